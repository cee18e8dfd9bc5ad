"""Personal data by patterns, and by the contexts in which known data stand.

Addresses, card and phone numbers with a fixed form are found by expressions.  They are then seeds for a bootstrap:
each of them, and each identifier-like word with several digits or an @, is an instance, and the words around it are its
lexical patterns, whatever it looks like itself.  Spark scores the graph of patterns and instances in rounds: a pattern is as good as the
instances that it meets, and an instance as good as its patterns.  Patterns that score high and were met by several
different instances mark further identifiers, which the expressions don't know.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wqflow.llm.words import small_batches
from wqflow.sources.sinks import store
from wqflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

#: Rounds of scoring, the score from which a pattern is trusted, and the different known instances that it needs.
ROUNDS, TRUSTED, LEAST_INSTANCES = 3, 0.8, 3

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SPACE = re.compile(r"\s")
PUNCTUATION = ".,;:!?\"'()[]{}<>"

#: A word with an @ or a digit; groups of digits that follow after single blanks belong to it.
IDENTIFIER = re.compile(r"(?<!\S)(?:[^\s@]*+@\S+|[^\s0-9]*+[0-9]\S*+(?:(?<=[0-9)]) \(?[0-9]{2}[0-9().-]*+(?!\w)){0,8}+)")


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    doubled = [int(x) for x in number[-2::-2]]
    return (sum(int(x) for x in number[::-2]) + sum(2 * x - 9 * (x > 4) for x in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap, found from their @, so that long words cost no more than others."""
    free = 0
    for match in EMAIL_DOMAIN.finditer(text):
        start = match.start()
        while start > free and LOCAL_PART.match(text[start - 1]):
            start -= 1
        if start < match.start():
            free = match.end()
            yield start, free


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of the data with a fixed form, by kind, then start."""
    found = [("email", *span) for span in emails(text)]
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) < 4 for x in m[0].split("."))]
        found += [("card", *m.span()) for m in CARD.finditer(text)
                  if m.end() - m.start() >= 13 and 13 <= len(n := digits(m[0])) <= 19 and passes_luhn(n)]
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return found


def contexts(text: str, start: int, end: int) -> list[str]:
    """Patterns of what stands at ``start:end``: the two words before it, and one word on either side."""
    before, after = ([bare for word in part.lower().split() if (bare := word.strip(PUNCTUATION))]
                     for part in (text[max(0, start - 60):start], text[end:end + 60]))
    second, first, following = *["^", "^", *before][-2:], [*after, "$"][0]
    return [f"{second} {first} _"] * (first != "^") + [f"{first} _ {following}"] * (first != "^" or following != "$")


def failed_its_check(word: str) -> bool:
    """Whether a word has the full form of an address, a card or a phone number, and yet isn't known as one."""
    return bool(IP.fullmatch(word) or PHONE.fullmatch(word) or CARD.fullmatch(word) and 13 <= len(digits(word)) <= 19)


def unknown_spans(text: str, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Identifier-like words apart from the ``known`` spans, which are in order.

    Words with fewer than four digits and no @ are no identifiers, and neither are numbers of a fixed form that failed
    its check, such as a card number with a wrong check digit.
    """
    at = 0
    for low, high in [*known, (len(text) + 1, 0)]:
        for match in IDENTIFIER.finditer(text, at, max(at, low)):
            word = match[0].strip(PUNCTUATION)
            start = match.start() + match[0].index(word)
            if ")" in word and "(" not in word and text[start - 1:start] == "(":
                start, word = start - 1, f"({word}"
            if match.end() != low and ("@" in word or len(digits(word)) >= 4) and not failed_its_check(word):
                yield start, start + len(word)
        if high > at:
            space = SPACE.search(text, high)
            at = space.start() if space else len(text)


def identifiers(text: str, known: list[tuple[str, int, int]]) -> list[dict]:
    """Known data and identifier-like words, once per context: ``start``, ``end``, ``pattern``, ``instance``, ``seed``.

    Known data are seeds; those that overlap count as one.
    """
    seeds: list[tuple[int, int]] = []
    for start, end in sorted((start, end) for _, start, end in known):
        if seeds and start < seeds[-1][1]:
            first, last = seeds.pop()
            start, end = first, max(last, end)
        seeds.append((start, end))
    return [{"start": start, "end": end, "pattern": pattern, "instance": hashlib.md5(text[start:end].encode()).hexdigest(),
             "seed": seed}
            for seed, spans in ((True, seeds), (False, unknown_spans(text, seeds)))
            for start, end in spans for pattern in contexts(text, start, end)]


def scan(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_<kind>``, the known ``base`` spans as text, and its ``identifiers``."""
    item = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.string()), ("instance", pa.string()),
                      ("seed", pa.bool_())])
    schema = pa.schema([("doc_id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in KINDS), ("base", pa.string()),
                        ("identifiers", pa.list_(item))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                known = known_spans(text or "")
                rows.append({"doc_id": doc_id, "base": ",".join(f"{kind}:{start}:{end}" for kind, start, end in known),
                             "identifiers": identifiers(text or "", known)}
                            | {f"n_{kind}": sum(x[0] == kind for x in known) for kind in KINDS})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, "
             "identifiers array<struct<start long, end long, pattern string, instance string, seed boolean>>")


def trusted_patterns(found: DataFrame) -> DataFrame:
    """Score the graph of patterns and instances; returns each trusted ``pattern`` with its ``score``.

    Seeds keep a score of 1 and other instances begin at 0.  A pattern's score is the mean of its instances' scores,
    and an instance's that of its patterns'.
    """
    edges = store(found.sparkSession, found.select(F.inline("identifiers")).groupBy("pattern", "instance").agg(
        F.max("seed").alias("seed")), "pattern-edges")
    seeds = edges.where("seed").select("instance").distinct().withColumn("known", F.lit(1.0))
    edges = edges.select("pattern", "instance").join(seeds, "instance", "left")
    scores = edges.select("instance", F.coalesce("known", F.lit(0.0)).alias("worth")).distinct()
    for turn in range(ROUNDS):
        patterns = edges.join(scores, "instance").groupBy("pattern").agg(
            F.avg("worth").alias("score"), F.count("known").alias("known_instances"))
        if turn < ROUNDS - 1:
            scores = store(found.sparkSession, edges.join(patterns.drop("known_instances"), "pattern").groupBy("instance").agg(
                F.coalesce(F.max("known"), F.avg("score")).alias("worth")), "instance-scores")
    return patterns.where((F.col("score") >= TRUSTED) & (F.col("known_instances") >= LEAST_INSTANCES)).select("pattern", "score")


def personal_data(documents: DataFrame) -> DataFrame:
    """Find personal data in every text: ``doc_id``, ``n_<kind>``, ``base`` and ``spans``.

    ``base`` lists the data with a fixed form as ``kind:start:end``, and ``spans`` adds those of kind ``context``.  A
    null text is empty.  Rows that repeat an id share the contextual spans of all their texts.
    """
    found = store(documents.sparkSession, scan(documents), "identifiers")
    new = found.select("doc_id", F.inline("identifiers")).where("not seed").join(trusted_patterns(found), "pattern")
    new = new.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("new"))
    added = F.transform("new", lambda x: F.concat_ws(":", F.lit("context"), x["start"], x["end"]))
    base = F.when(F.col("base") != "", F.col("base"))
    return found.drop("identifiers").join(new, "doc_id", "left").withColumn(
        "spans", F.concat_ws(",", base, F.array_join(added, ","))).drop("new")


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts by kind, a digest of the spans of fixed form, all spans and their number."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS), F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"),
                        "spans", F.regexp_count("spans", F.lit(":[0-9]+:")).cast("long").alias("n_spans"))
