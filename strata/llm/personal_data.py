"""Personal data: found by pattern, then by what the corpus gives away.

Emails, IP addresses, card and phone numbers are protected entities.  Words of
the same document may reveal them even after they are masked: the corpus tells
how strongly.  For entity e and term t the disclosure is

    PMI(e, t) / IC(e) = 1 + log P(e | t) / log(N / n(e))

which nears 1 for a term that never occurs without e.  P(e | t) is estimated as
(n(e,t) + P(e)) / (n(t) + 1), as if t had been seen once more, with e as often as
anywhere: few occurrences count, but for less than many.  In documents naming e,
terms above one threshold are removed and those above a lower one generalised.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.workspace import run_dir, table_path

KINDS = ("email", "ip", "card", "phone", "term")

# Quantifiers are possessive and candidates start where their run starts, so a
# long run of matching characters is read once and needs no deep stack.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Cheap signs that a text could match at all; most texts show none.
SIGNS = {
    "email": lambda text: F.contains(text, F.lit("@")),
    "ip": lambda text: F.regexp_like(text, F.lit(r"[0-9]\.[0-9]")),
    "card": lambda text: F.regexp_like(text, F.lit(PATTERNS["card"])),
    "phone": lambda text: F.contains(text, F.lit("+")),
}

REMOVE_AT = 0.9
GENERALISE_AT = 0.75


def matches(text: Column, pattern: Column | str, kind: str) -> Column:
    """Non-overlapping matches as ``array<struct<start, kind, end, value>>``,
    positions in code points.  ``kind`` is stored as its place in ``KINDS``."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:long,kind:int,end:long,value:string>>")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), pair["value"].alias("value")
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("value"))
    first = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    located = F.aggregate(pairs, first, add, lambda done: done["spans"])
    return F.when(SIGNS[kind](text), located).otherwise(none) if kind in SIGNS else located


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def weighed(digit: Column, place: Column) -> Column:
        d = digit.cast("int")
        return F.when(place % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    values = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), weighed)
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike(r"^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    "card": lambda v: F.length(_digits(v)).between(14, 19) & _luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def entities(text: Column) -> Column:
    """All protected entities of a text (null: none), by start, then kind."""
    whole = F.coalesce(text, F.lit(""))

    def valid(kind: str) -> Column:
        return F.filter(matches(whole, PATTERNS[kind], kind), lambda span: CHECKS[kind](span["value"]))

    return F.array_sort(F.concat(*map(valid, PATTERNS)))


def words(text: Column) -> Column:
    """Distinct lower-case words."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+")), "")


def disclosures(docs: DataFrame, mentions: DataFrame, text: str) -> DataFrame:
    """(entity_set, term, disclosure) of terms above ``GENERALISE_AT``.

    ``mentions`` has a row for every document and set of entities in it, with
    ``n_entity``, the documents that name the set, and the document's ``terms``.
    """
    pairs = (
        mentions.select("entity_set", "n_entity", F.explode("terms").alias("term"))
        .groupBy("entity_set", "n_entity", "term").agg(F.count(F.lit(1)).alias("together"))
    )
    of_corpus = docs.select(F.explode(words(F.col(text))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    share = F.col("n_entity") / F.lit(docs.count())
    given_term = (F.col("together") + share) / (F.col("n_term") + 1)
    return (
        pairs.filter(share < 1).join(of_corpus, "term")
        .select("entity_set", "term", (1 - F.log(given_term) / F.log(share)).alias("disclosure"))
        .filter(F.col("disclosure") >= GENERALISE_AT)
    )


def _masked(text: Column, spans: Column, removed: Column) -> Column:
    """``text`` with entities as ``[KIND]``, removed terms left out and
    generalised ones as ``[WORD]``; a span inside an earlier one is skipped."""

    def step(done: Column, s: Column) -> Column:
        name = F.element_at(F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS[:-1]], F.lit("[WORD]")), s["kind"] + 1)
        mask = F.when(F.array_contains(removed, F.lower(s["value"])), "").otherwise(name)
        new = F.struct(s["end"].alias("at"), F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), mask).alias("out"))
        return F.when(s["start"] >= done["at"], new).otherwise(done)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda d: F.concat(d["out"], F.substring(text, (d["at"] + 1).cast("int"), F.length(text))))


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``base`` (entities), ``spans`` (entities
    and disclosing terms) and the ``clean`` text.

    A null text has no spans and stays null; rows sharing a key share their
    terms, rows without one get entities only.  Other columns are left out.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    found = rows.withColumn("base", entities(F.col("text")))

    path = run_dir(spark, "entity_mentions")
    named = F.array_distinct(F.transform("base", lambda e: F.xxhash64(e["kind"], e["value"])))
    (
        found.filter(F.size("base") > 0)
        .select("doc_id", F.monotonically_increasing_id().alias("row"), named.alias("entities"), words(F.regexp_replace("text", PATTERNS["email"], " ")).alias("terms"))
        .write.parquet(path)
    )
    naming = spark.read.parquet(path)
    # Entities named by the same documents disclose alike and are counted as one.
    path = run_dir(spark, "entity_sets")
    (
        naming.select("row", F.explode("entities").alias("entity"))
        .groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"), F.sum(F.xxhash64("row").cast("decimal(20,0)")).alias("entity_set"))
        .write.parquet(path)
    )
    mentions = (
        naming.select("doc_id", "row", F.explode("entities").alias("entity")).join(spark.read.parquet(path), "entity")
        .select("doc_id", "row", "entity_set", "n_entity").distinct()
    )
    path = run_dir(spark, "sets_by_document")
    mentions.write.parquet(path)
    mentions = spark.read.parquet(path)
    with_words = mentions.join(naming.select("row", "terms"), "row")
    terms = (
        with_words.select("doc_id", "entity_set", F.explode("terms").alias("term")).join(disclosures(rows, with_words, "text"), ["entity_set", "term"])
        .groupBy("doc_id").agg(
            F.collect_set("term").alias("terms"),
            F.collect_set(F.when(F.col("disclosure") >= REMOVE_AT, F.col("term"))).alias("removed"),
        )
    )
    path = run_dir(spark, "terms_by_document")
    terms.write.parquet(path)
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    with_terms = F.when(
        F.col("terms").isNotNull(), F.array_sort(F.concat("base", matches(F.col("text"), pattern, "term")))
    ).otherwise(F.col("base"))
    return (
        found.join(spark.read.parquet(path), "doc_id", "left")
        .withColumn("spans", with_terms)
        .select("doc_id", "base", "spans", _masked(F.col("text"), F.col("spans"), F.coalesce("removed", F.array().cast("array<string>"))).alias("clean"))
    )


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = sanitise(spark.read.parquet(table_path(sf_dir, "documents")))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
