"""Replace personal data and secrets with keyed stand-ins of the same form.

Email addresses, IP addresses, phone, payment card, social security and bank
account numbers, access keys, passwords, tokens and titled names are found by
pattern.  Each distinct value gets one stand-in, derived from a secret key,
everywhere in the corpus: letters stay letters of the same script and case,
digits stay digits, separators stay, addresses remain valid, card and account
numbers keep their issuer or country and valid check digits, and given names
keep the gender that a title shows.  Each word of a name has its own stand-in,
which also replaces the document's other mentions of that word, with or without
a title.  Initials and particles such as "van" stay.  Values whose stand-ins
collide with each other or with a real value are derived again until all are
distinct.

Names without any title in their document, and names in scripts without
capitals, are not found.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import materialize
from ridgeline.sources.tables import read_table

#: titles before names; the first ones show a woman
WOMEN = "Mrs|Ms|Miss|Sra|Srta|Señora|Señorita|Frau|Mme|Mlle|Madame|Mademoiselle|Госпожа|Г-жа|г-жа|Κυρία"
TITLES = WOMEN + "|Mr|Sr|Señor|Herr|Monsieur|Dr|Dra|Doctor|Prof|Professor|Господин|Г-н|г-н|Κύριος"
_EDGE, _END = r"(?<![\p{L}\p{M}\p{N}])", r"(?![\p{L}\p{M}\p{N}])"
_WORD = r"\p{Lu}(?:[\p{L}\p{M}]++|(?=['’]\p{Lu}))(?:['’]\p{Lu}[\p{L}\p{M}]++)*+"
#: what may stand before a word of a name: particles and initials
_LEAD = r"(?:(?:van|von|der|den|de|del|di|da|dos|du|la|le|zu|bin|al) |d['’]|\p{Lu}\. ?)*+"
_PART = rf"(?!(?:{TITLES}){_END}){_LEAD}{_WORD}"
_NAME = rf"{_PART}(?:[ \-]{_PART}){{0,3}}"
#: a word that may mention a name found elsewhere in the document
MENTION = _EDGE + _WORD + _END
_HEX = "[0-9A-Fa-f]{1,4}"
#: kinds of private values in the order in which they are tried at a position
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)+",
    "secret": r"(?<=password=|passwd=|pwd=)[^\s\"']{6,}+|(?<=(?:token|secret|api_key|apikey) ?[=:] ?\"?)[A-Za-z0-9_\-]{16,}+",
    "access_key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "account": r"(?<![A-Za-z0-9])(?=[A-Z]{2}\d{2}(?:[ A-Z]{0,8}\d){8})[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?:[A-Z0-9]{1,3}| \d{1,3})?(?![A-Za-z0-9])",
    "ipv6": rf"(?<![\w:])(?=[A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|[0-9A-Fa-f]{{4}}(?::{_HEX}){{0,5}}::(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\w:])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<!\d)[3-6]\d{3}(?:[ \-]?\d{4}){3}(?!\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ \-.]?)?\(\d{2,4}\)[ \-.]?\d{3,4}[ \-.]?\d{3,4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ \-.]?\d{2,4}){3,4}(?!\d)"
             r"|(?<![\w.\-])(?:\d{3}[ \-.]\d{3}[ \-.]\d{4}|0\d(?:[ \-.]\d{2}){4}|0\d{2,4}[ \-]\d{3,4}[ \-]\d{3,4})(?![\w\-])",
    "social_security": r"(?<![\w.\-])\d{3}-\d{2}-\d{4}(?![\w\-])",
    "name": rf"(?<= )(?<={_EDGE}(?:{TITLES})\.? ){_NAME}",
}
#: given names for stand-ins, by script and by the gender that a title shows
GIVEN_NAMES = {
    "": ("Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Marco Nils Oscar Paul Rafael Simon Tomas Victor",
         "Alma Berta Clara Diana Elena Frida Greta Helena Irene Julia Karin Laura Marta Nora Olivia Paula Rosa Sara Teresa Vera"),
    r"\p{IsCyrillic}": ("Алексей Борис Виктор Глеб Дмитрий Егор Игорь Кирилл Максим Николай Павел Роман Сергей Тимур",
                        "Алла Вера Галина Дарья Елена Ирина Ксения Лариса Мария Нина Ольга Полина Софья Татьяна"),
    r"\p{IsGreek}": ("Αλέξανδρος Γιώργος Δημήτρης Ηλίας Κώστας Μιχάλης Νίκος Πέτρος Σπύρος Χρήστος",
                     "Αγγελική Βασιλική Δέσποινα Ειρήνη Ιωάννα Κατερίνα Μαρία Σοφία Φωτεινή Χριστίνα"),
}
#: letters and digits that stand in for each other
_SMALL = ["abcdefghijklmnopqrstuvwxyz", "àáâãäåæçèéêëìíîïñòóôõöøùúûüýčćđšžłąęńśźżőűřěťďňğşœ",
          "абвгдежзийклмнопрстуфхцчшщъыьэюяёіїєґ", "αβγδεζηθικλμνξοπρσςτυφχψωάέήίόύώϊϋ"]
ALPHABETS = ["0123456789", *_SMALL, *(letters.upper() for letters in _SMALL)]

ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: every pattern needs one of these or a digit
HINTS = ["@", "AKIA", "ASIA", "password=", "passwd=", "pwd=", "token", "secret", "api_key", "apikey", *TITLES.split("|")]
_KINDS = [("email", r"^[^@\s]+@[^@\s]+$"), ("access_key", r"^(?:AKIA|ASIA)[A-Z0-9]{16}$"), ("ip", r"^\d+(?:\.\d+){3}$"),
          ("card", r"^[3-6]\d{3}(?:[ \-]?\d{4}){3}$"), ("phone", r"^[+(\d][\d() .\-]+$"), ("account", r"^[A-Z]{2}\d{2}(?: ?[A-Z0-9]{1,4})+$"),
          ("name", f"^{_NAME}$")]


def _draw(key: str, value: Column, place: Column | int, limit: Column | int) -> Column:
    """A keyed number below ``limit`` for one place of a value."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), value, F.lit(place) if isinstance(place, int) else place.cast("string")), 256)
    return (F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % limit).cast("int")


def _same_shape(key: str, seed: Column, text: Column) -> Column:
    """Every letter and digit replaced by another of its script, case and kind; hexadecimal text stays so."""
    letters = F.when(text.rlike("^(?:[0-9a-f]+|[0-9A-Fa-f]*:[0-9A-Fa-f:]+)$"), 6).otherwise(26)

    def one(char: Column, at: Column) -> Column:
        def pick(alphabet: str) -> Column:
            count = letters if len(alphabet) == 26 else F.lit(len(alphabet))
            return F.lit(alphabet).substr(_draw(key, seed, at, count) + 1, F.lit(1))

        # letters of other scripts become Latin ones, so that none stays
        new = F.when(char.rlike(r"\p{Lu}"), pick(_SMALL[0].upper())).when(char.rlike(r"\p{L}"), pick(_SMALL[0])).otherwise(char)
        for alphabet in ALPHABETS:
            new = F.when((char != "") & F.lit(alphabet).contains(char), pick(alphabet)).otherwise(new)
        return new

    return F.array_join(F.transform(F.split(text, ""), one), "")


def _with_check_digit(number: Column) -> Column:
    """The card number with the last digit that makes its alternating digit sum a multiple of ten."""
    digits = F.slice(F.split(F.regexp_replace(number, r"\D", ""), ""), 1, 15)
    total = F.aggregate(F.transform(digits, lambda d, i: F.when(i % 2 == 0, (d.cast("int") * 2) % 10 + (d.cast("int") / 5).cast("int"))
                                    .otherwise(d.cast("int"))), F.lit(0), lambda a, b: a + b)
    return F.concat(number.substr(F.lit(1), F.length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def _with_account_check(number: Column) -> Column:
    """The account number with the two digits after its country that make it 1 modulo 97, letters counting from 10."""
    plain = F.translate(number, " ", "")
    turned = F.concat(plain.substr(F.lit(5), F.length(plain)), plain.substr(1, 2), F.lit("00"))
    rest = F.aggregate(F.regexp_extract_all(turned, F.lit("[0-9A-Z]"), F.lit(0)), F.lit(0), lambda total, char: F.when(
        char <= "9", (total * 10 + F.ascii(char) - 48) % 97).otherwise((total * 100 + F.ascii(char) - 55) % 97))
    return F.concat(number.substr(1, 2), F.lpad((98 - rest).cast("string"), 2, "0"), number.substr(F.lit(5), F.length(number)))


def _derive(values: DataFrame, key: str) -> DataFrame:
    """Stand-in for each ``value`` of ``kind`` at its current ``attempt``; ``gender`` is set for given names only.

    A value has a part that stays before and after the part that changes.
    Later attempts add digits, letters in surnames and further names in given
    names, so even short values end up distinct.
    """
    value, kind, attempt = F.col("value"), F.col("kind"), F.col("attempt").cast("string")
    before = (F.when(kind.isin("access_key", "account"), "^.{4}").when(kind == "card", "^.").when(kind == "phone", r"^(?:\+\d{1,3}|0)?").otherwise("^"))
    after = F.when(kind == "email", r"(?:\.[^.@]+)+$").otherwise("$")
    parts = values.withColumn("before", F.coalesce(F.regexp_substr(value, before), F.lit(""))).withColumn("after", F.coalesce(F.regexp_substr(value, after), F.lit("")))
    body = F.concat(F.expr("substring(value, length(before) + 1, length(value) - length(before) - length(after))"),
                    F.repeat(F.when(kind == "name", F.lower(F.right(value, F.lit(1)))).otherwise("0"), (F.col("attempt") / 4).cast("int")))
    seed = F.concat_ws("\x1f", F.lower(value), attempt)
    names = F.lit(None)
    for script, (male, female) in GIVEN_NAMES.items():
        names = F.when(value.rlike(script), F.split(F.when(F.col("gender") == "f", female).otherwise(male), " ")).otherwise(names)
    given = F.initcap(F.array_join(F.transform(F.sequence(F.lit(0), F.col("attempt")),
                                               lambda i: F.element_at(names, _draw(key, seed, i, F.size(names)) + 1)), ""))
    address = F.array_join(F.transform(F.array(*map(F.lit, (223, 254, 254, 254))), lambda limit, i: (_draw(key, seed, i, limit) + 1).cast("string")), ".")
    drawn = F.when(kind == "ip", address).when(F.col("gender").isNotNull(), given).otherwise(
        F.concat(F.col("before"), _same_shape(key, seed, body), F.col("after")))
    checked = F.transform(F.array(drawn), lambda n: F.when(kind == "card", _with_check_digit(n))
                          .when(kind == "account", _with_account_check(n)).otherwise(n))
    return parts.withColumn("stand_in", checked[0]).drop("before", "after")


def stand_ins(values: DataFrame, key: str) -> DataFrame:
    """One distinct stand-in for each of ``values(value, kind, gender)``; none equals a real value."""
    current = materialize(_derive(values.withColumn("attempt", F.lit(0)), key), "stand-ins")
    while True:
        taken = current.groupBy("stand_in").agg(F.min("value").alias("owner"), F.count(F.lit(1)).alias("n"))
        real = current.select(F.col("value").alias("stand_in")).withColumn("real", F.lit(True))
        clashes = materialize(taken.join(real, "stand_in", "left").filter("n > 1 or real").select("stand_in", "owner", "real"), "clashes")
        if clashes.isEmpty():
            return current
        marked = current.join(clashes, "stand_in", "left").withColumn(
            "again", F.col("owner").isNotNull() & (F.col("real").isNotNull() | (F.col("owner") != F.col("value"))))
        again = _derive(marked.filter("again").select("value", "kind", "gender", (F.col("attempt") + 1).alias("attempt")), key)
        current = materialize(marked.filter("not again").select(*current.columns).unionByName(again), "stand-ins")


def _replace_words(text: Column, new: Column) -> Column:
    """The text with each word that has an entry in the map ``new`` replaced by it."""
    return F.array_join(F.zip_with(F.split(text, MENTION, -1), F.regexp_extract_all(text, F.lit(MENTION), F.lit(0)),
                                   lambda other, word: F.concat(other, F.coalesce(F.element_at(new, word), word, F.lit("")))), "")


def replace_private_data(docs: DataFrame, key: str, count: str | None = "n_private") -> DataFrame:
    """``docs`` with private values in ``text`` replaced and their number in the last column ``count``.

    All other columns and all rows stay, repeated ones included; a column of
    ``docs`` that is itself named ``count`` gives way to the number.  With
    ``count`` None the columns are those of ``docs``.  NULL and empty texts
    stay as they are.
    """
    if count:
        docs = docs.drop(count)
    own, row = "_found_values", "_row_key"
    hinted = F.coalesce(F.col("text").rlike("[0-9]"), F.lit(False))
    for hint in HINTS:
        hinted = hinted | F.coalesce(F.col("text").contains(hint), F.lit(False))
    marked = materialize(docs.filter(hinted).withColumn(own, F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
                         .withColumn(row, F.struct(F.xxhash64("doc_id", "text"), F.col("doc_id"))), "private")
    kind = F.lit("secret")
    for name, pattern in reversed(_KINDS):
        kind = F.when(F.col("value").rlike(pattern), name).otherwise(kind)
    female = F.regexp_extract_all("text", F.lit(rf"{_EDGE}(?:{WOMEN})\.? (?:(?:{TITLES})\.? )*({_NAME})"), F.lit(1))
    is_name = F.col("full").rlike(dict(_KINDS)["name"])
    words = F.when(is_name, F.regexp_extract_all("full", F.lit(MENTION), F.lit(0))).otherwise(F.array("full"))
    # words before the last space are given names; a double surname stays one
    n_given = F.when(is_name, F.size(F.regexp_extract_all(F.regexp_replace("full", "[^ ]+$", ""), F.lit(MENTION), F.lit(0)))).otherwise(0)
    parts = F.transform(words, lambda word, i: F.struct(word.alias("value"), (i < n_given).alias("given")))
    spots = (marked.filter(F.size(own) > 0).select(row, F.explode(own).alias("full"), female.alias("women"))
             .select(row, F.array_contains("women", F.col("full")).alias("woman"), F.inline(parts)))
    values = (spots.groupBy("value").agg(F.max("given").alias("given"), F.max(F.col("given") & F.col("woman")).alias("woman"))
              .select("value", kind.alias("kind"), F.when(F.col("woman"), "f").when(F.col("given"), "m").alias("gender")))
    chosen = stand_ins(values, key)
    by_row = (spots.select(row, "value").distinct().join(chosen.select("value", "stand_in", "kind"), "value")
              .groupBy(row).agg(F.map_from_entries(F.collect_list(F.struct("value", "stand_in"))).alias("_stand_ins"),
                                F.max(F.col("kind") == "name").alias("_named")))
    new, named = F.col("_stand_ins"), F.col("_named")
    rest = F.split("text", ANY, -1)
    replaced = F.array_join(F.zip_with(
        F.when(named, F.transform(rest, lambda text: _replace_words(text, new))).otherwise(rest),
        F.transform(own, lambda v: F.coalesce(F.element_at(new, v), _replace_words(v, new))),
        lambda text, value: F.concat(text, F.coalesce(value, F.lit("")))), "")
    mentions = F.aggregate(rest, F.lit(0), lambda n, text: n + F.size(F.filter(
        F.regexp_extract_all(text, F.lit(MENTION), F.lit(0)), lambda word: F.element_at(new, word).isNotNull())))
    changed = (marked.join(by_row, row, "left")
               .withColumn("_n_values", F.size(own) + F.when(named, mentions).otherwise(0))
               .withColumn("text", F.when(F.size(own) > 0, replaced).otherwise(F.col("text")))
               .select(*docs.columns, "_n_values"))
    out = docs.filter(~hinted).withColumn("_n_values", F.lit(0)).unionByName(changed)
    return out.withColumnRenamed("_n_values", count) if count else out.drop("_n_values")


def surrogate_key(spark: SparkSession) -> str:
    """The secret that stand-ins are derived from, set as ``ridgeline.surrogate.key``; one for this session where it is unset."""
    key = spark.conf.get("ridgeline.surrogate.key", None)
    if not key:
        key = secrets.token_hex(16)
        spark.conf.set("ridgeline.surrogate.key", key)
    return key


def run_private_data(spark: SparkSession, base: str) -> DataFrame:
    return replace_private_data(read_table(spark, base, "documents"), surrogate_key(spark))
