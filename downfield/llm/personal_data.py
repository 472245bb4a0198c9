"""Personal data in documents: fixed formats, and identifiers found by the company they keep.

E-mail and IP addresses, card and phone numbers are recognised by format.
They serve as seeds, as do long strings of random letters and digits: the
words around a seed form a pattern, and other values met in the same pattern
may be identifiers that no format covers ("my phone number is 555 0101",
`token = "k3y-41997"`). Patterns and values make up a graph. A pattern is
trusted by the share of its different values that are known; a value is
trusted as much as its best pattern. Trusted values vouch for further patterns
until a round adds no value. Random strings count as secrets only where a
trusted pattern says so: elsewhere they may be digests or names of files.

Only identifier-like tokens (holding digits or an @; digit groups parted by
single spaces are one) and the seeds enter the graph, so it is small beside the texts, which are read once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm.components import stored
from downfield.sources.tables import read_table
from downfield.workspace import new_run_dir

# Secrets are found by context alone.
KINDS = ("email", "ip", "card", "phone", "secret")
SECRET = KINDS.index("secret")

# Known values that a pattern needs at least, and the trust from which a value counts.
SUPPORT, TRUST = 3, 0.5
# Context is what stands within so many characters of a value.
REACH = 60

SPAN = "struct<start: int, kind: int, end: int>"
CANDIDATE = "struct<start: int, end: int, kind: int, value: string, patterns: array<string>>"

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match starts inside a run of digits, and no part gives digits back: long runs take linear time.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
# Groups of digits that may be parts of one number.
DIGITS = re.compile(r"[0-9]+(?:-[0-9]+)*")
WORD = re.compile(r"[^\W\d]+")
# A name that a value is assigned to, and strings that look random.
ASSIGNED = re.compile(r"([^\W\d]+)[\"']?\s*([=:])\s*[\"']?$")
NAMED = re.compile(r"[^\W\d]+[=:](?!//|$)")
RANDOM = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9_+/-]{32,}={0,2}")
LEAST_DIGITS = 4


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    at = text.find("@")
    while at >= 0:
        local = LOCAL_PART.match(text[end:at][::-1]).end()
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        end = domain.end() if domain else at + 1
        at = text.find("@", end)


def _luhn(digits: str) -> bool:
    values = [int(x) for x in reversed(digits)]
    return sum(values[::2] + [2 * x - 9 * (x > 4) for x in values[1::2]]) % 10 == 0


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything in a known format, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(x[-4:]) <= 255 and not x[:-4].strip("0") for x in m[0].split("."))]
    for m in CARD.finditer(text):
        if 14 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def _patterns(text: str, start: int, end: int) -> list[str]:
    """What stands around a place: two words before it, one on either side, and the name it is assigned to."""
    before = [x.lower() for x in WORD.findall(text, max(0, start - REACH), start)[-2:]]
    after = [x.lower() for x in WORD.findall(text, end, end + REACH)[:1]]
    found = [" ".join(before) + " _"] if len(before) == 2 else []
    found += [f"{before[-1]} _ {after[0]}"] if before and after else []
    assigned = ASSIGNED.search(text[max(0, start - REACH) : start])
    return found + ([f"{assigned[1].lower()} {assigned[2]} _"] if assigned else [])


def _tokens(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Places of tokens that hold digits or an @ and overlap nothing known; neighbouring digit groups are one."""
    start, end, digits = 0, 0, False
    taken = iter(known)
    span = next(taken, None)
    for m in TOKEN.finditer(text):
        a, b = m.span()
        while span and span[2] <= a:
            span = next(taken, None)
        token = m[0]
        if named := NAMED.match(token):
            a, token = a + named.end(), token[named.end() :]
        if token[0] in "\"'" and token[0] in token[1:]:
            token = token[: token.index(token[0], 1)]
            b = a + len(token)
        a, b = a + len(token) - len(token.lstrip("([{<\"'")), b - len(token) + len(token.rstrip(".,;:!?)]}>\"'"))
        if a >= b or (span and span[0] < b):
            continue
        more = DIGITS.fullmatch(text, a, b) is not None
        if not (digits and more and a == end + 1 and text[end] == " "):
            if start < end:
                yield start, end
            start = a
        end, digits = b, more
    if start < end:
        yield start, end


def _candidates(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    found = [(a, b, kind) for a, kind, b in known]
    for a, b in _tokens(text, known):
        if "@" in text[a:b] or sum(map(str.isdigit, text[a:b])) >= LEAST_DIGITS:
            found.append((a, b, SECRET if RANDOM.fullmatch(text, a, b) else -1))
    return [{"start": a, "end": b, "kind": kind, "value": text[a:b], "patterns": p} for a, b, kind in found if (p := _patterns(text, a, b))]


def _scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    span = pa.struct({"start": pa.int32(), "kind": pa.int32(), "end": pa.int32()})
    candidate = pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.int32(), "value": pa.string(), "patterns": pa.list_(pa.string())})
    kind = pa.struct({"base": pa.list_(span), "candidates": pa.list_(candidate)})
    for batch in batches:
        rows = []
        for text in batch:
            text = text.as_py() or ""
            known = fixed_formats(text)
            rows.append({"base": [{"start": a, "kind": k, "end": b} for a, k, b in known], "candidates": _candidates(text, known)})
        yield pa.array(rows, kind)


def trusted_values(edges: DataFrame, folder: str) -> DataFrame:
    """Score the graph of patterns and values; return value, kind and trust of those that patterns show to be identifiers.

    `edges` has a row for each different (pattern, value), with the kind of
    value (-1: not known). Known values of other kinds than secrets are not
    returned. Each round's values go below `folder`.
    """
    seeds = edges.where("kind >= 0").select("value", "kind", F.lit(1.0).alias("trust")).distinct()
    sizes = stored(edges.groupBy("pattern").agg(F.count("*").alias("n")), f"{folder}/sizes")
    asked = edges.where((F.col("kind") < 0) | (F.col("kind") == SECRET)).select("pattern", "value")
    known, n_learned = seeds, -1
    for step in range(1000):
        votes = edges.select("pattern", "value").join(known, "value").groupBy("pattern", "kind").agg(F.sum("trust").alias("known"), F.count("*").alias("n_known"))
        patterns = votes.where(F.col("n_known") >= SUPPORT).join(sizes, "pattern").select("pattern", "kind", (F.col("known") / F.col("n")).alias("trust"))
        best = asked.join(patterns, "pattern").groupBy("value").agg(F.max(F.struct("trust", "kind")).alias("b")).select("value", "b.kind", "b.trust")
        learned = stored(best.where(F.col("trust") >= TRUST), f"{folder}/learned-{step}")
        # Known values only ever gain trust, so an equal number means the same values.
        before, n_learned = n_learned, learned.count()
        if n_learned == before:
            return learned
        known = seeds.unionByName(learned.join(seeds, "value", "left_anti"))
    raise RuntimeError("the patterns did not settle")


def find_personal_data(docs: DataFrame, folder: str, text: str = "text") -> DataFrame:
    """Add `base` and `learned`, the spans found by format and by context, to each row.

    Spans are (start, kind, end) in code points, `kind` an index into KINDS;
    no learned span overlaps a base one. A null text counts as empty. Rows
    are independent: null and repeated keys stay as they are. Columns named
    base or learned are replaced. Intermediate results go below `folder`.
    """
    others = [c for c in docs.columns if c not in (text, "base", "learned", "_row", "_scan")]
    scan = F.arrow_udf(_scan, f"struct<base: array<{SPAN}>, candidates: array<{CANDIDATE}>>")
    scanned = docs.select(*(F.col(f"`{c}`") for c in others), scan(F.col(f"`{text}`")).alias("_scan"), F.monotonically_increasing_id().alias("_row"))
    scanned.write.parquet(f"{folder}/scanned")
    spark = docs.sparkSession
    scanned = spark.read.parquet(f"{folder}/scanned")

    candidates = scanned.select("_row", F.explode("_scan.candidates").alias("c")).select("_row", "c.*")
    edges = candidates.select(F.explode("patterns").alias("pattern"), "value", "kind").groupBy("pattern", "value").agg(F.max("kind").alias("kind"))
    edges.write.parquet(f"{folder}/edges")
    values = trusted_values(spark.read.parquet(f"{folder}/edges"), f"{folder}/values")
    spans = candidates.where((F.col("kind") < 0) | (F.col("kind") == SECRET)).drop("kind").join(values, "value").groupBy("_row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("learned"))
    joined = scanned.join(spans, "_row", "left")
    empty = F.array().cast(f"array<{SPAN}>")
    return joined.select(*(F.col(f"`{c}`") for c in others), F.col("_scan.base").alias("base"), F.coalesce("learned", empty).alias("learned"))


def _listed(spans: F.Column) -> F.Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, new_run_dir(spark, "personal-data"))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("bigint")
    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(KINDS) if k != SECRET]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.concat("base", "learned")).alias("spans"))
