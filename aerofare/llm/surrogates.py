"""Replace personal data in texts by keyed surrogates of the same type and format.

Every entity is reduced to a canonical form (an address in small letters, a number's
digits), and a keyed digest of that form gives its surrogate. So one person, number or
account keeps one surrogate through the whole corpus, however it is written, and nobody
without the key can redo the mapping. Surrogates that fall on each other or on a real
value are drawn again until all are distinct. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.sources.tables import read_table
from aerofare.workspace import stored

#: For trials only; a corpus that leaves the house needs a secret key of its own.
TRIAL_KEY = "trial key"

#: Titles that precede a name, by the gender they tell.
MALE_TITLES = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Госпожа")

_EDGE, _END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_NAME = r"\p{Lu}[\p{L}'’-]+"
#: Starts where no such sign stands before it, so that a long unbroken text is read once.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
SECRET = _EDGE + r"[0-9a-fA-F]{32,64}" + _END
ADDRESS = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
CARD = r"(?<!\d)(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{13,19})(?!\d)"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
#: Ten digits without a country code.
LOCAL_PHONE = r"(?<![\p{L}\p{N}+])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)"
PERSON = _EDGE + rf"(?:{'|'.join(MALE_TITLES + FEMALE_TITLES)})\.? {_NAME}(?: {_NAME})?"
#: Parts that stay: the title before a name, and long numbers without the check digit of a card.
KEPT = ("title", "number")
ENTITY = "|".join((EMAIL, SECRET, ADDRESS, CARD, PHONE, LOCAL_PHONE, PERSON))


def _checked(digits: Column) -> Column:
    """Whether the last digit is the check digit of a card number."""
    return F.call_function("luhn_check", digits)


def _whole(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def _parts(value: Column) -> Column:
    """The entity's parts (kind, spelling): a name's words one by one, else the whole."""
    names = F.split(value, " ")
    gender = F.when(F.rtrim(names[0], F.lit(".")).isin(*FEMALE_TITLES), "female").otherwise("male")
    last = F.size(names) - 1
    words = F.transform(names, lambda word, k: F.struct(F.when(k == 0, "title").when(k == last, "surname").otherwise(gender).alias("kind"), word.alias("spelling")))
    kind = F.when(value.contains("@"), "email").when(_whole(value, ADDRESS), "address").when(value.startswith("+") | _whole(value, LOCAL_PHONE), "phone").when(_whole(value, CARD), F.when(_checked(F.regexp_replace(value, r"\D", "")), "card").otherwise("number"))
    return F.when(value.rlike(r"^\p{L}+\.? \p{Lu}"), words).otherwise(F.array(F.struct(F.coalesce(kind, F.lit("secret")).alias("kind"), value.alias("spelling"))))


def _canonical(kind: Column, spelling: Column) -> Column:
    digits = F.regexp_replace(spelling, r"\D", "")
    return F.when(kind == "phone", F.right(digits, F.lit(10))).when(kind == "card", digits).otherwise(F.lower(spelling))


def _draw(kind: Column, canonical: Column, attempt: Column, key: str) -> Column:
    """The canonical surrogate that a digest of key, kind, value and attempt gives."""
    def digest(*parts: Column) -> Column:
        return F.sha2(F.concat_ws("\x00", F.lit(key), *parts, attempt.cast("string")), 256)

    own = digest(kind, canonical)
    digits = F.translate(own, "abcdef", "012345")
    card = F.substring(digits, F.lit(1), F.length(canonical) - 1)
    checked = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda last: F.concat(card, last.cast("string"))), _checked)[0]
    octets = F.concat_ws(".", *[F.conv(F.substring(own, k, 2), 16, 10) for k in (1, 3, 5, 7)])

    def letters(value: Column, consonants: str, vowels: str, at: int) -> Column:
        pairs = [F.translate(F.substring(value, at + k, 1), "0123456789abcdef", signs) for k, signs in enumerate((consonants, vowels) * 4)]
        return F.concat(*pairs)

    def name(consonants: str, vowels: str) -> Column:
        end = F.when(kind == "female", F.lit(vowels[0])).when(kind == "male", F.lit(consonants[9])).otherwise("")
        more = F.when(attempt > 0, letters(own, consonants, vowels, 20)).otherwise("")
        return F.concat(F.left(letters(own, consonants, vowels, 1), F.lit(5) + (kind == "surname").cast("int")), more, end)

    latin, cyrillic = ("bdfghklmnprstvwz", "aeiouaeiouaeioua"), ("бвгджзклмнпрстфх", "аеиоуаеиоуаеиоуа")
    domain = digest(F.lit("domain"), F.substring_index(canonical, "@", -1))
    email = F.concat(letters(own, *latin, 1), F.lit("."), F.substring(digits, 20, 4), F.lit("@"), letters(domain, *latin, 1), F.lit(".example."), F.substring_index(canonical, ".", -1))
    return (
        F.when(kind == "email", email).when(kind == "address", octets)
        .when(kind == "card", checked).when(kind == "phone", F.substring(digits, F.lit(1), F.length(canonical)))
        .when(kind == "secret", F.left(F.concat(own, own), F.length(canonical)))
        .when(canonical.rlike(r"\p{IsCyrillic}"), name(*cyrillic)).otherwise(name(*latin))
    )


def _spelled(kind: Column, spelling: Column, surrogate: Column) -> Column:
    """The surrogate in the format of the original: its signs between digits, its capitals."""
    kept = F.length(F.regexp_replace(spelling, r"\D", "")) - F.length(surrogate)
    poured = F.aggregate(
        F.split(spelling, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("seen")),
        lambda done, sign: F.when(~sign.rlike(r"^\d$"), F.struct(F.concat(done.text, sign).alias("text"), done.seen.alias("seen"))).otherwise(F.struct(
            F.concat(done.text, F.when(done.seen < kept, sign).otherwise(F.substring(surrogate, done.seen - kept + 1, F.lit(1)))).alias("text"), (done.seen + 1).alias("seen"))),
    ).text
    capitals = (F.upper(spelling) == spelling) & (F.lower(spelling) != spelling)
    cased = F.when(capitals, F.upper(surrogate)).when(kind.isin("surname", "male", "female"), F.initcap(surrogate)).otherwise(surrogate)
    return F.when(kind.isin(*KEPT), spelling).when(kind.isin("phone", "card"), poured).otherwise(cased)


def distinct_surrogates(spark: SparkSession, entities: DataFrame, key: str) -> DataFrame:
    """(kind, canonical, surrogate), no two alike within a kind and none a value of ``entities``."""
    drawn = entities.select("kind", "canonical", F.lit(0).alias("attempt"))
    while True:
        drawn = stored(spark, drawn.withColumn("surrogate", _draw(F.col("kind"), F.col("canonical"), F.col("attempt"), key)), "surrogates")
        holder = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "canonical")).canonical.alias("holder"))
        real = entities.select("kind", F.col("canonical").alias("surrogate"), F.lit(True).alias("real"))
        judged = drawn.join(holder, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        again = (F.col("holder") != F.col("canonical")) | F.col("real").isNotNull()
        if judged.filter(again).isEmpty():
            return drawn.drop("attempt")
        drawn = judged.select("kind", "canonical", (F.col("attempt") + again.cast("int")).alias("attempt"))


def _renamed(text: Column, names: Column) -> Column:
    """``text`` with each name (old, new) replaced where it stands as a word."""
    return F.aggregate(names, text, lambda done, name: F.regexp_replace(done, F.concat(F.lit(_EDGE), name.old, F.lit(_END)), name.new))


def replace_personal_data(spark: SparkSession, documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with surrogates in ``text``, and ``n_replaced``, the entities replaced.

    Finds e-mail addresses, phone numbers, card numbers with a valid check digit, IP addresses, hexadecimal secrets and
    names after a title. A name found so is replaced wherever else the same text mentions
    it; ``n_replaced`` does not count those mentions. Needs ``doc_id`` and ``text``; other
    columns stay as they are, but for one named ``n_replaced``. Null and empty texts stay as they are, and so do texts
    without entities. Rows may repeat ids or be equal; an empty table stays empty.
    """
    documents = documents.drop("n_replaced")
    rows = documents.select(F.xxhash64("doc_id", "text").alias("_row"), F.posexplode(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).alias("at", "value"))
    parts = rows.distinct().select("_row", "at", F.posexplode(_parts(F.col("value"))).alias("part", "entity"))
    found = stored(spark, parts.select("_row", "at", "part", "entity.*").withColumn("canonical", _canonical(F.col("kind"), F.col("spelling"))), "entities")
    known = distinct_surrogates(spark, found.filter(~F.col("kind").isin(*KEPT)).select("kind", "canonical").distinct(), key)
    spelled = found.join(known, ["kind", "canonical"], "left").select("_row", "at", "kind", "spelling", F.struct("part", _spelled(F.col("kind"), F.col("spelling"), F.col("surrogate")).alias("text")).alias("new"))
    name = F.when(F.col("kind").isin("surname", "male", "female"), F.struct(F.col("spelling").alias("old"), F.col("new.text").alias("new")))
    whole = spelled.groupBy("_row", "at").agg(F.array_join(F.array_sort(F.collect_list("new")).text, " ").alias("new"), F.collect_list(name).alias("names"), F.bool_or(F.col("kind") != "number").alias("replaced"))
    lists = whole.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("at", "new"))).new.alias("_new"), F.array_distinct(F.flatten(F.collect_list("names"))).alias("_names"), F.count_if("replaced").cast("int").alias("_count"))
    between = F.split("text", ENTITY, -1)
    text = F.when(F.col("_new").isNull(), F.col("text")).otherwise(F.array_join(F.transform(F.arrays_zip(between.alias("old"), F.col("_new").alias("new")), lambda x: F.concat(_renamed(x.old, F.col("_names")), F.coalesce(x.new, F.lit("")))), ""))
    joined = documents.withColumn("_row", F.xxhash64("doc_id", "text")).join(lists, "_row", "left")
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in documents.columns], F.coalesce("_count", F.lit(0)).alias("n_replaced"))


def document_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` with personal data replaced: doc_id, text, n_replaced."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(spark, documents, spark.conf.get("spark.aerofare.surrogateKey", TRIAL_KEY))
