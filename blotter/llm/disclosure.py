"""Personal data and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
Other words can reveal the same person: a nickname that only documents with one
address have says as much as the address.  How much a term discloses of an
entity is measured over the whole corpus by pointwise mutual information, as a
share of the entity's own information content: 1 means that whoever reads the
term knows the entity.  Terms above a threshold are personal data wherever they
stand, also in documents without the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import FEW_IDS, written

# Possessive repeats and look-behinds keep matching linear on long runs without changing what matches;
# \G lets a match start right after the one before it.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

LETTER = r"[\p{L}\p{M}\p{N}_]"
#: Words, with single hyphens inside them.
WORD = rf"{LETTER}++(?:-{LETTER}++)*+"

#: Characters on either side of an entity by which copies of one passage are known.
REACH = 60
#: So many fingerprints of a text tell whether it is a near copy of another one.
FINGERPRINTS = 8
SPAN = "array<struct<start: bigint, end: bigint, value: string>>"


def _matches(text: Column, pattern: str | Column) -> Column:
    """All matches with their places, found by the lengths of what lies between them."""
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    zero = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("out"))

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(s["out"], span).alias("out"))

    places = F.aggregate(F.filter(pairs, lambda x: x["value"].isNotNull()), zero, step, lambda s: s["out"])
    return F.when(F.rlike(text, pattern), places).otherwise(F.array().cast(SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def worth(c: Column, i: Column) -> Column:
        n = c.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(n > 9, n - 9).otherwise(n)

    return F.aggregate(F.transform(F.split(F.reverse(digits), "(?!^)(?=.)"), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def entities(text: Column) -> dict[str, Column]:
    """Spans (start, end, value) of each kind of entity in a text, in characters, without overlap within a kind."""

    def card(x: Column) -> Column:
        digits = _digits(x["value"])
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)

    return {
        "email": _matches(text, EMAIL),
        "ip": F.filter(_matches(text, IP), lambda x: x["value"].rlike(rf"^(?:{BYTE}\.){{3}}{BYTE}$")),
        "card": F.filter(_matches(text, CARD), card),
        "phone": F.filter(_matches(text, PHONE), lambda x: F.length(_digits(x["value"])).between(9, 15)),
    }


def _listed(spans: dict[str, Column]) -> Column:
    def named(kind: str, of: Column) -> Column:
        return F.transform(of, lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"]))

    return F.array_join(F.concat(*[named(kind, of) for kind, of in spans.items()]), ",")


def _surroundings(text: Column, x: Column) -> Column:
    low = F.greatest(x["start"] - REACH, F.lit(0))
    return F.xxhash64(F.substring(text, (low + 1).cast("int"), (x["start"] - low).cast("int")), F.substring(text, (x["end"] + 1).cast("int"), F.lit(REACH)))


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case, without the parts of e-mail addresses."""
    rest = F.when(text.contains("@"), F.regexp_replace(text, EMAIL, " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(F.lower(rest), F.lit(WORD), F.lit(0)))


def _fingerprints(words: Column) -> list[Column]:
    """Numbers that near copies of a text mostly share, and others hardly ever: the least hashes of three words in a row."""
    twos = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))
    runs = F.zip_with(twos, F.slice(words, F.lit(3), F.size(words)), lambda a, b: F.xxhash64(a, b))

    def least(seed: int) -> Column:
        return F.array_min(F.transform(runs, lambda x: F.xxhash64(x, F.lit(seed))))

    return [least(k).alias(f"print_{k}") for k in range(FINGERPRINTS)]


def _places(text: Column, terms: Column) -> Column:
    """Where any of ``terms`` stands as a whole word outside e-mail addresses."""
    whole = F.concat(F.lit(rf"(?iu)(?<!{LETTER})(?<!{LETTER}-)(?:"), F.array_join(terms, "|"), F.lit(rf")(?!{LETTER})(?!-{LETTER})"))
    emails = _matches(text, EMAIL)
    outside = F.filter(_matches(text, whole), lambda w: ~F.exists(emails, lambda e: (w["start"] < e["end"]) & (e["start"] < w["end"])))
    return F.transform(outside, lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"), F.lower(w["value"]).alias("value")))


def _copied(df: DataFrame, name: str) -> DataFrame:
    """``df`` written out, and copied to every task if it is small, so that no text moves."""
    df = written(df, name)
    return F.broadcast(df) if df.count() <= FEW_IDS else df


def _telling(found: DataFrame, texts: DataFrame, threshold: float, support: int) -> DataFrame:
    """The words (word) that disclose an entity; ``found`` has key and near, ``texts`` has key and text."""
    carriers = (
        found.select("key", F.explode("near").alias("n")).groupBy("key", F.col("n.entity").alias("entity")).agg(F.min("n.place").alias("place"))
    )
    total = float(max(found.count(), 2))
    # An entity in fewer surroundings can't reach the support with any word.
    often = carriers.groupBy("entity").agg(F.count_distinct("place").alias("places")).where(F.col("places") >= support)
    alone = found.select(F.explode(F.array_distinct("near.entity")).alias("entity")).groupBy("entity").agg(F.count("*").alias("n_entity"))
    alone = written(alone.join(often, "entity").where(F.col("n_entity") < total).select("entity", "n_entity"), "entity-counts")
    near = carriers.join(alone, "entity").groupBy("key").agg(F.collect_list(F.struct("entity", "place")).alias("near"))
    words = texts.join(_copied(near, "entity-texts"), "key").select("near", _words(F.col("text")).alias("words"))
    prints = [f"print_{k}" for k in range(FINGERPRINTS)]
    pairs = (
        words.select("near", *_fingerprints(F.col("words")), F.explode("words").alias("word"))
        .where(F.col("word").rlike(r"\p{L}"))
        .select("word", *prints, F.inline("near"))
    )
    # A word that an entity has in near copies of few texts only says nothing about it.
    different = F.least(F.count_distinct("place"), *[F.count_distinct(c) for c in prints])
    common = pairs.groupBy("entity", "word").agg(F.count("*").alias("both"), different.alias("places")).where(F.col("places") >= support)
    common = written(common, "entity-terms")
    if common.isEmpty():
        return common.select("word")
    candidates = written(common.select("word").distinct(), "candidate-terms")
    every = texts.select(F.explode(_words(F.col("text"))).alias("word"))
    if candidates.count() <= FEW_IDS:
        # Only these words leave the texts.
        known = every.join(F.broadcast(candidates), "word").groupBy("word").agg(F.count("*").alias("n_word"))
    else:
        known = written(every.groupBy("word").agg(F.count("*").alias("n_word")), "word-counts").join(candidates, "word")
    information = F.log2(F.lit(total) / F.col("n_entity"))
    mutual = F.log2(F.col("both") * F.lit(total) / (F.col("n_entity") * F.col("n_word")))
    return common.join(alone, "entity").join(known, "word").where(mutual >= threshold * information).select("word").distinct()


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.9, support: int = 3) -> DataFrame:
    """Spans of personal data in every whole text: (doc_id, email, ip, card, phone, term, sanitised).

    Each kind is an array of (start, end, value) in characters, end exclusive, in
    order.  A term is a word with a letter whose mutual information with some
    entity, counted over whole documents, is at least ``threshold`` of the
    entity's information, and that shares documents with the entity in at
    least ``support`` different surroundings of it and as many different texts;
    copies of one passage and near copies of one text count once.  Terms are
    listed wherever they stand in any text.  ``sanitised`` is the text with all
    of these spans removed.

    A NULL text is empty.  Repeated rows and NULL ids each keep their own row, an
    empty table gives an empty result, and other columns are ignored, whatever their names.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = entities(whole)
    kinds = list(base)
    found = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text"), *[v.alias(k) for k, v in base.items()])
    near = F.transform(F.concat(*kinds), lambda x: F.struct(F.lower(x["value"]).alias("entity"), _surroundings(F.col("text"), x).alias("place")))
    # Equal texts have equal terms, so a text is known by its checksum.
    found = written(found.select(F.md5("text").alias("key"), "doc_id", "text", *kinds, near.alias("near")), "entities")
    texts = found.select("key", "text")
    none = F.array().cast(SPAN)

    telling = _copied(_telling(found, texts, threshold, support), "telling-terms")
    if telling.isEmpty():
        terms = found.withColumn("term", none)
    else:
        hits = texts.select("key", F.explode(_words(F.col("text"))).alias("word")).join(telling, "word").groupBy("key").agg(F.collect_set("word").alias("terms"))
        places = texts.join(_copied(hits, "texts-with-terms"), "key").select("key", _places(F.col("text"), F.col("terms")).alias("term"))
        places = _copied(places.groupBy("key").agg(F.first("term").alias("term")), "term-places")
        terms = found.join(places, "key", "left").withColumn("term", F.coalesce("term", none))
    spans = F.transform(F.concat(*kinds, "term"), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
    clean = F.when(F.size(spans) > 0, sanitised(F.col("text"), spans)).otherwise(F.col("text"))
    return terms.select(F.col("doc_id").alias(doc_id), *kinds, "term", clean.alias("sanitised"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with every span of ``spans`` replaced by ``[removed]``; spans may overlap."""
    zero = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))

    def step(s: Column, x: Column) -> Column:
        kept = F.substring(text, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int"))
        out = F.when(x["start"] >= s["at"], F.concat(s["out"], kept, F.lit("[removed]"))).otherwise(s["out"])
        return F.struct(out.alias("out"), F.greatest(s["at"], x["end"]).alias("at"))

    return F.aggregate(F.array_sort(spans), zero, step, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in all ``documents``."""
    found = personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    kinds = ["email", "ip", "card", "phone"]
    base = _listed({k: F.col(k) for k in kinds})
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(base, 256).alias("base_sha256"),
        _listed({k: F.col(k) for k in [*kinds, "term"]}).alias("spans"),
        F.size("term").cast("long").alias("n_term"),
        "sanitised",
    )
