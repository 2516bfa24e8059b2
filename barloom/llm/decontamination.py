"""Benchmark contamination detection in pure Spark SQL, including copies with different numbers, names and units.

Documents and items are normalised to templates: "Ann walks 3 miles" becomes ``<name> walks <number> <unit>``. Template
windows are joined by hash. Matches for the same item and offset form an alignment, whose placeholders are then checked
for consistency. A re-parameterised question replaces every occurrence of a value with the same new value, and never
maps two names to one. A text that only shares the template's structure does not follow these constraints.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import row_key
from barloom.operators.joins import broadcast_if_small, join_lookup

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words that appear in questions.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
# Units of length, mass, volume, time, currency, etc. Those in the first list also match with a plural "s".
_REGULAR_UNITS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile milligram gram
    kilogram ton tonne ounce pound lb milliliter liter millilitre litre pint quart gallon cup second minute hour day
    week month year cent dollar euro rupee degree watt volt joule calorie byte acre""".split()
_OTHER_UNITS = "inch inches foot feet mm cm km ft mg kg oz ml mph kph yen percent % $ € £ ¥ ₹".split()
_UNITS = [*_REGULAR_UNITS, *(f"{unit}s" for unit in _REGULAR_UNITS), *_OTHER_UNITS]
# Words that are capitalised because they start a sentence, and so are not names.
_SENTENCE_STARTERS = """The An This That These Those There He She It We You They His Her Its Their What Which Who When Where Why
    How If Then And But Or So In On At To Of For From With By After Before Each Every All Is Are Was Were Do Does Did
    Can Will Find Let Given Suppose""".split()

_NAME_WORD_PATTERN = rf"(?=\p{{Lu}})(?!(?:{'|'.join(_SENTENCE_STARTERS)})(?!\p{{L}}))\p{{Lu}}\p{{Ll}}[\p{{L}}\p{{M}}]*+"
# Group repetition is bounded because Java's regex matcher recurses on each repetition.
_TOKEN_PATTERN = (
    rf"\p{{Ll}}[\p{{L}}\p{{M}}]*+|{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN}){{0,3}}|[\p{{IsHan}}\p{{IsHiragana}}\p{{IsKatakana}}]"
    r"|\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,/:][0-9]++){0,8}|[%$€£¥₹]"
)

# Bloom filter size in 64-bit words, which caps it at 16 MB regardless of benchmark size.
_BLOOM_FILTER_WORDS = 1 << 20

# Token arrays are dozens of times larger than their text, and Spark can't spill them. Texts larger than _UNCUT_BYTES
# are therefore split into chunks with a stride of _PIECE_TOKENS tokens.
_UNCUT_BYTES = 1 << 16
_PIECE_TOKENS = 1 << 13


@dataclass(frozen=True)
class MatchRules:
    """Contamination thresholds, measured in tokens: words, full names, numbers and currency symbols.

    Texts are compared in windows of ``window`` tokens. A shorter item forms a single window, and items shorter than
    ``min_item_tokens`` are ignored. A window with fewer than ``min_fixed_words`` non-placeholder tokens must match
    verbatim, as must the windows of an alignment with more than ``max_conflicts`` inconsistent substitutions. A
    document is contaminated if qualifying windows cover at least ``enough_tokens`` or ``enough_share`` of one item.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_fixed_words: int = 3
    max_conflicts: int = 0
    enough_tokens: int = 13
    enough_share: float = 0.7


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _canonicalize_tokens(tokens: Column, lowercase_tokens: Column) -> Column:
    def canonicalize(token: Column, lowercase_token: Column) -> Column:
        return (
            F.when(
                lowercase_token.between("0", ":") | lowercase_token.isin(_NUMBER_WORDS),
                NUMBER,
            )
            .when(lowercase_token.isin(_UNITS), UNIT)
            .when(
                (token != lowercase_token) & token.rlike(f"^{_NAME_WORD_PATTERN}"), NAME
            )
            .otherwise(lowercase_token)
        )

    return F.zip_with(tokens, lowercase_tokens, canonicalize)


def canonical_template(text: Column) -> Column:
    """Return a text's lowercase tokens, with values replaced by ``<number>``, ``<name>`` and ``<unit>``."""
    return _canonicalize_tokens(_tokenize(text), F.transform(_tokenize(text), F.lower))


def _with_template(df: DataFrame, text: Column) -> DataFrame:
    tokenized = df.withColumn("tokens", _tokenize(text)).withColumn(
        "lowered", F.transform("tokens", F.lower)
    )
    return tokenized.withColumn(
        "template", _canonicalize_tokens(F.col("tokens"), F.col("lowered"))
    )


def _pieces(text: Column, overlap: int) -> Column:
    """Split a text into an array of chunks, each with its ``text`` and token offset (``before``).

    Chunks split on token boundaries and overlap by ``overlap`` tokens, so that no window is lost.
    """
    # Java's regex matcher runs a possessive quantifier as a loop, without recursion.
    next_token = f"(?:.*?(?:{_TOKEN_PATTERN}))"
    chunk_pattern = rf"(?s)\G(?=({next_token}{{1,{_PIECE_TOKENS + overlap}}}+)){next_token}{{1,{_PIECE_TOKENS}}}+"
    chunks = F.regexp_extract_all(text, F.lit(chunk_pattern), 1)
    return F.transform(
        F.when(F.octet_length(text) > _UNCUT_BYTES, chunks).otherwise(F.array(text)),
        lambda chunk, index: F.struct(
            chunk.alias("text"), (index * _PIECE_TOKENS).alias("before")
        ),
    )


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, F.col("position"), F.col("width"))


def _explode_windows(df: DataFrame) -> DataFrame:
    """Return one row per window of ``width`` tokens, with its 1-based ``position`` and its template hash as ``key``."""
    last_start = F.size("template") - F.col("width") + 1
    windows = df.withColumn(
        "position", F.explode(F.when(last_start >= 1, F.sequence(F.lit(1), last_start)))
    )
    return windows.withColumn("key", F.xxhash64(_slice_window("template")))


def _window_values() -> Column:
    """Return the window's lowercase tokens as a plain slice, which Spark evaluates as it generates each window.

    A lambda here would run in a later step. Until then Spark would buffer all windows of a text, each with a copy of
    all its tokens, making memory usage quadratic in the text's length.
    """
    return _slice_window("lowered")


def _is_placeholder(token: Column) -> Column:
    return token.startswith("<")


def _build_item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Index each item both as written and in lowercase, since names can't be detected in a single-case copy."""
    variants = benchmark.select(
        "item_id", F.explode(F.array("text", F.lower("text"))).alias("text")
    ).distinct()
    items = _with_template(variants, F.col("text")).filter(
        F.size("tokens") >= rules.min_item_tokens
    )
    return _explode_windows(
        items.withColumn("width", F.least(F.size("tokens"), F.lit(rules.window)))
    ).select(
        "key",
        "item_id",
        F.xxhash64("text").alias("spelling"),
        F.size("tokens").alias("item_tokens"),
        F.col("position").alias("item_position"),
        _slice_window("template").alias("kinds"),
        _window_values().alias("item_values"),
    )


def _build_document_windows(
    docs: DataFrame, item_windows: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the document windows that pass a Bloom filter of ``item_windows``, so that only those are shuffled."""
    widths = [
        width for (width,) in item_windows.select(F.size("kinds")).distinct().collect()
    ] or [rules.window]
    word_index = F.pmod("key", F.lit(_BLOOM_FILTER_WORDS))
    mask = F.expr(
        "shiftleft(1L, int(key >> 32 & 63)) | shiftleft(1L, int(key >> 40 & 63))"
    )
    bloom_filter = item_windows.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    texts = docs.select(row_key().alias("row_key"), F.col("text").cast("string"))
    chunks = texts.select("row_key", F.inline(_pieces(F.col("text"), rules.window - 1)))
    templates = _with_template(chunks, F.col("text"))
    windows = _explode_windows(templates.withColumn("width", F.explode(F.lit(widths))))
    candidates = windows.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("word")) & (F.col("bits").bitwiseAND(mask) == mask),
    )
    position = (F.col("before") + F.col("position")).alias("text_position")
    return candidates.select(
        "row_key", "key", position, _window_values().alias("values")
    )


def _union_arrays(arrays: Column) -> Column:
    """Aggregate a group's arrays into their distinct elements. Each use is bounded by the length of one item."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _count_conflicts(substitutions: Column) -> Column:
    """Count inconsistent substitutions: one value with several replacements, or several names with the same one."""

    def count_duplicates(pairs: Column, field: str) -> Column:
        return F.size(pairs) - F.size(F.array_distinct(pairs[field]))

    return count_duplicates(substitutions, "item_values") + count_duplicates(
        F.filter(substitutions, lambda x: x["kinds"] == NAME), "values"
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the pairs of document ``row_key`` and item case variant whose overlap meets the thresholds."""
    item_windows = broadcast_if_small(_build_item_windows(benchmark, rules))
    matches = join_lookup(
        _build_document_windows(docs, item_windows, rules), item_windows, ["key"]
    )

    is_verbatim = F.col("values") == F.col("item_values")
    substitutions = F.filter(
        F.arrays_zip("kinds", "item_values", "values"),
        lambda token: _is_placeholder(token["kinds"]),
    )
    pair_keys = ["row_key", "item_id", "spelling", "item_tokens"]
    # For collect_set, Spark sorts a task's matches with all their columns, so drop the windows' token arrays first.
    valid_matches = matches.filter(
        is_verbatim | (F.size("kinds") - F.size(substitutions) >= rules.min_fixed_words)
    ).select(
        *pair_keys,
        (F.col("text_position") - F.col("item_position")).alias("shift"),
        "item_position",
        F.size("kinds").alias("width"),
        substitutions.alias("swaps"),
        is_verbatim.alias("is_verbatim"),
    )
    covered_positions = F.sequence(
        "item_position", F.col("item_position") + F.col("width") - 1
    )
    alignments = valid_matches.groupBy(*pair_keys, "shift").agg(
        _union_arrays(F.col("swaps")).alias("swaps"),
        _union_arrays(covered_positions).alias("covered"),
        _union_arrays(F.when(F.col("is_verbatim"), covered_positions)).alias(
            "verbatim"
        ),
    )
    is_consistent = _count_conflicts(F.col("swaps")) <= rules.max_conflicts
    overlaps = alignments.groupBy(*pair_keys).agg(
        F.size(
            _union_arrays(
                F.when(is_consistent, F.col("covered")).otherwise(F.col("verbatim"))
            )
        ).alias("matched_tokens"),
        F.size(_union_arrays(F.col("verbatim"))).alias("verbatim_tokens"),
    )
    scored = overlaps.withColumn(
        "coverage", F.col("matched_tokens") / F.col("item_tokens")
    )
    return scored.filter(
        (F.col("matched_tokens") >= rules.enough_tokens)
        | (F.col("coverage") >= rules.enough_share)
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Check each full text in ``docs`` (``doc_id``, ``text``) against ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated`` and ``n_items`` for each row. The item with the highest coverage (lowest id on
    ties) is reported as ``item_id``, ``coverage``, ``matched_tokens`` and ``swapped`` (whether values were replaced).
    Null or empty texts are never flagged, and an empty benchmark flags nothing. Rows with a null or duplicate id are
    each checked on their own text, regardless of length. Other columns are ignored. Empty input returns no rows.
    """
    swapped = (F.col("matched_tokens") > F.col("verbatim_tokens")).alias("swapped")
    ranked_match = F.struct(
        (-F.col("coverage")).alias("rank"),
        "item_id",
        swapped,
        "coverage",
        "matched_tokens",
    )
    matches = _find_overlaps(docs, benchmark, rules).groupBy("row_key")
    matches = matches.agg(
        F.size(F.collect_set(F.struct("item_id"))).alias("n_items"),
        F.min(ranked_match).alias("best"),
    )
    return join_lookup(
        docs.select("doc_id", row_key().alias("row_key")), matches, ["row_key"], "left"
    ).select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        F.zeroifnull("best.coverage").alias("coverage"),
        F.zeroifnull("best.matched_tokens").alias("matched_tokens"),
        F.coalesce("best.swapped", F.lit(False)).alias("swapped"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all input columns."""
    contaminated_keys = broadcast_if_small(
        _find_overlaps(docs, benchmark, rules).select("row_key").distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key"))
    return keyed_docs.join(contaminated_keys, "row_key", "left_anti").select("doc.*")
