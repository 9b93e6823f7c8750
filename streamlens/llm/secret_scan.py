"""Finding credentials in texts: fixed patterns and sliding-window entropy."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Assigned values (group 2), access keys and hexadecimal keys, with the least length that counts.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
# Strings that could be keys, by the characters they use, with the entropy in bits
# that some window of them must reach.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
MIN_ENTROPY = {"^[0-9A-Fa-f]+$": 3.1, "^[0-9A-Za-z]+$": 3.7, "": 3.8}
# Harmless strings that look random: UUIDs, dates in names, paths of words, samples.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"(19|20)\d\d-[01]\d-[0-3]\d",
           r"^[A-Za-z]*([/_-][A-Za-z]+)*[/_-]?\d{0,4}$", r"(?i)example|sample|dummy|placeholder|x{6}|0{8}|1234567")

BLOCK = 256  # matches that are placed in one fold
SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often a fold inside refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _located(text: Column, pattern: str, matches: Column, keep: Column, rank: int, kind: str) -> Column:
    """Spans of the matches whose flag in ``keep`` is set; offsets count code points from 0.

    The texts between the matches give the offsets, since Spark's pattern functions return none.
    """
    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + match["size"]
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(match["keep"], F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    def begins(parts: Column) -> Column:
        return F.aggregate(parts, F.array(F.lit(0)), lambda ends, part: F.concat(
            ends, F.array(F.element_at(ends, -1) + part["at"])))

    def moved(part: Column, by: Column) -> Column:
        return F.transform(part["found"], lambda span: F.struct(
            (span["start"] + by).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            (span["end"] + by).alias("end")))

    # A fold copies its state at every step. So blocks of matches are placed first, each from its own
    # beginning, then the blocks; no state grows with all matches of a long text.
    gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), F.length)
    steps = F.arrays_zip(gaps.alias("gap"), F.transform(matches, F.length).alias("size"), keep.alias("keep"))
    blocks = _with(steps, lambda steps: F.transform(
        F.sequence(F.lit(1), F.size(steps), F.lit(BLOCK)), lambda first: F.slice(steps, first, F.lit(BLOCK))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))
    placed = F.transform(blocks, lambda block: F.aggregate(block, start, step))
    spans = _with(placed, lambda parts: F.flatten(F.zip_with(
        parts, F.slice(begins(parts), F.lit(1), F.size(parts)), moved)))
    return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any window of the text.

    The fold keeps how often each character stands in the window, and the sum of
    c * log2(c) over these counts c. Moving on by one changes two counts: of the
    character that leaves and of the one that enters. So the work grows with the
    length of the text only. Shorter texts are one window.
    """
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def most(chars: Column, letters: Column) -> Column:
        entering = F.transform(chars, lambda c: F.array_position(letters, c).cast("int"))
        # Each step's entering character beside the one that leaves (0 while the first window fills up).
        moves = _with(entering, lambda e: F.arrays_zip(
            e.alias("come"), F.slice(F.concat(F.array_repeat(F.lit(0), window), e), F.lit(1), F.size(e)).alias("go")))

        def step(state: Column, move: Column) -> Column:
            come, go = move["come"], move["go"]
            left = F.when(go > 0, F.get(state["counts"], go - 1)).otherwise(0)
            found = F.get(state["counts"], come - 1) - F.when(come == go, 1).otherwise(0)
            total = state["sum"] - weight(left) + weight(left - 1) - weight(found) + weight(found + 1)
            size = F.least(state["n"] + 1, F.lit(window))
            full = state["n"] + 1 >= F.least(F.size(chars), F.lit(window))
            return F.struct(
                (state["n"] + 1).alias("n"),
                F.transform(state["counts"], lambda count, k: count + F.when(k == come - 1, 1).otherwise(0)
                            - F.when(k == go - 1, 1).otherwise(0)).alias("counts"),
                total.alias("sum"),
                F.greatest(state["most"], F.when(full, F.log2(size) - total / size).otherwise(0.0)).alias("most"))

        start = F.struct(F.lit(0).alias("n"), F.array_repeat(F.lit(0), F.size(letters)).alias("counts"),
                         F.lit(0.0).alias("sum"), F.lit(0.0).alias("most"))
        return F.aggregate(moves, start, step, lambda state: state["most"])

    return F.when(F.length(text) > 0, _with(F.split(text, ""), lambda chars: _with(
        F.array_distinct(chars), lambda letters: most(chars, letters)))).otherwise(0.0)


def looks_random(text: Column, window: int = WINDOW, allowed=ALLOWED) -> Column:
    """Whether a candidate mixes letters and digits, isn't allowed, and has a window of high entropy."""
    least = F.lit(float("inf"))
    for characters, bits in reversed(MIN_ENTROPY.items()):
        least = F.when(text.rlike(characters), F.lit(bits)).otherwise(least)
    mixed = text.rlike("[0-9]") & text.rlike("[A-Za-z]")
    for pattern in allowed:
        mixed = mixed & ~text.rlike(pattern)
    return F.when(mixed, window_entropy(text, window) >= least).otherwise(False)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed=ALLOWED) -> DataFrame:
    """One row per document: id and ``secrets``, an array of (start, rank, kind, end) in text order.

    ``assign``, ``access`` and ``hex`` are matches of the fixed patterns that
    are long enough; ``entropy`` marks other strings with a window of high
    entropy that no allow-list pattern suppresses and no fixed match overlaps.
    Null and empty texts have no secrets, repeated rows are scanned alike, an
    empty table gives no rows and other columns are ignored.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    long_hex = "[0-9a-f]{16,}"  # finds what the hex pattern finds after its length check
    matched = rows.select(
        "id", "text", F.regexp_extract_all(text, F.lit(PATTERNS["assign"][0]), 0).alias("assign"),
        F.regexp_extract_all(text, F.lit(PATTERNS["assign"][0]), 2).alias("values"),
        F.regexp_extract_all(text, F.lit(PATTERNS["access"][0]), 0).alias("access"),
        F.regexp_extract_all(text, F.lit(long_hex), 0).alias("hex"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), 0).alias("candidates"))
    matched = matched.withColumn("random", F.transform("candidates", lambda c: looks_random(c, allowed=allowed)))
    def long_enough(strings: str, kind: str) -> Column:
        return F.transform(strings, lambda s: F.length(s) >= PATTERNS[kind][2])

    fixed = F.concat(
        _located(text, PATTERNS["assign"][0], F.col("assign"), long_enough("values", "assign"), 0, "assign"),
        _located(text, PATTERNS["access"][0], F.col("access"), long_enough("access", "access"), 1, "access"),
        _located(text, long_hex, F.col("hex"), long_enough("hex", "hex"), 2, "hex"))
    random = F.when(F.exists("random", lambda r: r), _located(
        text, CANDIDATE, F.col("candidates"), F.col("random"), 3, "entropy")).otherwise(F.array().cast(f"array<{SPAN}>"))
    found = matched.select("id", fixed.alias("fixed"), random.alias("random"))
    other = F.filter("random", lambda r: ~F.exists("fixed", lambda f: (f["start"] < r["end"]) & (r["start"] < f["end"])))
    return found.select(F.col("id").alias(id_col), F.array_sort(F.concat("fixed", other)).alias("secrets"))


def secret_report(secrets: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per kind, a digest of the fixed kinds' spans, and all spans as ``kind:start:end`` text."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secrets.select(
        id_col, *map(count, PATTERNS),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), count("entropy"))
