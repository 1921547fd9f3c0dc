"""PII detection and masking using bootstrapped contextual extraction, implemented in Spark SQL.

The seeds are validated email addresses, IP addresses, card numbers and phone numbers, plus any
known PII identifiers supplied by the caller. Every other identifier-like token is a candidate. The
words around each mention form its context patterns, giving a bipartite graph of patterns and
values. A pattern is trusted when nearly all its values are PII, a candidate is classified as PII
when it matches a trusted pattern, and the two scores are updated alternately. Only distinct values
are counted, so duplicate texts cannot inflate a pattern's confidence.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    upper,
    when,
)

from tastelab.llm.tables import (
    document_key,
    join_annotations,
    to_keyed_rows,
    materialise,
    text_or_empty,
)
from tastelab.operators.joins import lookup_join

# Regex for each seed type. The lookbehinds and possessive quantifiers do not affect the matches;
# they keep matching linear and avoid stack overflows on very long runs of letters or digits.
SEED_REGEXES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DISCOVERED_PII_TYPE = "identifier"
# A candidate has at least seven characters: grouped digits, or a single token containing a digit.
CANDIDATE_REGEX = (
    r"(?<![\p{L}0-9._%+@/-])(?:"
    r"\(?[0-9][ ().0-9-]{5,}[0-9](?![._%+@/-]?[\p{L}0-9])"
    r"|(?=[\p{L}._%+@/-]*+[0-9])[\p{L}0-9][\p{L}0-9._%+@/-]{5,}[\p{L}0-9])"
)
PII_TYPES = (*SEED_REGEXES, DISCOVERED_PII_TYPE)
CONTEXT_CHARS = 60

_PREFILTER_REGEX = "[0-9@]"
_BLOCK_CHARS = 256
_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, confidence: double>>"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping parameters that control when a pattern is trusted.

    A pattern's confidence is ``sum(value scores) / (value count + doubt)``, where ``doubt`` is a
    smoothing term. A seed scores 1; a candidate scores the confidence of its best trusted pattern.
    """

    iterations: int = 3
    min_confidence: float = 0.8
    doubt: float = 1.0


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (kind, start, end, confidence) for every row.

    Spans use zero-based, end-exclusive code point offsets and are sorted by kind in ``PII_TYPES``
    order, then by start. Seed spans of different kinds may overlap; discovered spans never overlap
    another span. Null or empty text has no spans. Duplicate rows and rows with a null id are
    included, and other columns are ignored.

    ``known`` supplies additional seeds, such as customer numbers, in a ``value`` column and can be
    any size. They are only detected if they match ``CANDIDATE_REGEX``; nulls and duplicates have
    no effect.
    """
    span = struct("kind", "start", "end", "confidence").alias("span")
    sortable_span = struct(array_position(lit(list(PII_TYPES)), col("kind")), span)
    spans = sort_array(collect_list(sortable_span))["span"].alias("spans")
    spans_by_doc = _find_pii_spans(docs, config, known).groupBy("key").agg(spans)
    annotated = join_annotations(docs.select(document_key()), spans_by_doc, "left")
    return annotated.select(
        "key.doc_id", coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans")
    )


def mask_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged into one placeholder. Texts
    without spans, including nulls, are unchanged. Spans are detected as in ``find_personal_data``.
    """
    rows = to_keyed_rows(docs)
    may_have_spans = text_or_empty("row.text").rlike(_PREFILTER_REGEX)
    redactions = _build_redactions(_find_pii_spans(docs, config, known))
    annotated = join_annotations(rows.filter(may_have_spans), redactions, "left")
    text = when(isnull("marks"), col("row.text")).otherwise(
        _apply_redactions(col("row.text"))
    )
    masked = annotated.select(col("row").withField("text", text).alias("row"))
    return masked.union(rows.filter(~may_have_spans).select("row")).select("row.*")


def extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract seeds and candidates that overlap no seed, with their offsets and context patterns."""
    texts = docs.select(document_key(), text_or_empty()).filter(
        col("text").rlike(_PREFILTER_REGEX)
    )
    regexes = {**SEED_REGEXES, DISCOVERED_PII_TYPE: CANDIDATE_REGEX}
    matches_by_kind = texts.select(
        "key", inline(array(*map(_find_regex_matches, regexes, regexes.values())))
    )
    following_gaps = F.slice("gaps", 2, size("values"))
    with_context = arrays_zip(
        col("values").alias("value"), "gaps", following_gaps.alias("following")
    )
    matches = matches_by_kind.select(
        "key", "kind", posexplode(with_context).alias("place", "match")
    )
    matches = matches.filter(col("match.value").isNotNull()).select(
        "key",
        "kind",
        "place",
        "match.value",
        (length("match.gaps") + length("match.value")).alias("advance"),
        right("match.gaps", lit(CONTEXT_CHARS)).alias("before"),
        left("match.following", lit(CONTEXT_CHARS)).alias("after"),
    )

    end = F.sum("advance").over(Window.partitionBy("key", "kind").orderBy("place"))
    spans = matches.distinct().repartition("key").withColumn("end", end)
    spans = spans.withColumn("start", col("end") - length("value")).filter(
        _is_valid_match()
    )
    is_seed = col("kind") != DISCOVERED_PII_TYPE
    doc_window = Window.partitionBy("key")
    prev_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = coalesce(
        (prev_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    mentions = spans.withColumn("overlaps", overlaps).filter(is_seed | ~col("overlaps"))
    return mentions.select(
        "key",
        "kind",
        "start",
        "end",
        "value",
        _build_context_patterns().alias("patterns"),
    )


def discover_identifiers(
    mentions: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the ``value`` and ``confidence`` of each candidate classified as PII.

    ``mentions`` is the output of ``extract_mentions`` with an added ``is_seed`` column.
    """
    edges = mentions.select(explode("patterns").alias("pattern"), "value", "is_seed")
    is_seed = bool_or("is_seed").alias("is_seed")
    edges = materialise(edges.groupBy("pattern", "value").agg(is_seed))
    pattern_counts = edges.groupBy("pattern").agg(
        count("*").alias("n_values"), count_if("is_seed").alias("n_seeds")
    )
    denominator = col("n_values") + config.doubt
    # Seed scores are fixed, and patterns with too few values can never be trusted, so prune both.
    eligible_patterns = materialise(
        pattern_counts.filter(col("n_values") / denominator >= config.min_confidence)
    )
    edges = materialise(
        lookup_join(edges.filter(~col("is_seed")), eligible_patterns, "pattern")
    )

    pii_values = edges.select("value", lit(0.0).alias("confidence")).limit(0)
    total = 0.0
    for _ in range(config.iterations):
        scored_edges = lookup_join(edges, pii_values, "value", "left").fillna(
            0.0, "confidence"
        )
        confidence = ((col("n_seeds") + F.sum("confidence")) / denominator).alias(
            "confidence"
        )
        patterns = scored_edges.groupBy("pattern", "n_values", "n_seeds").agg(
            confidence
        )
        trusted_patterns = patterns.filter(col("confidence") >= config.min_confidence)
        trusted_edges = lookup_join(
            edges,
            materialise(trusted_patterns.select("pattern", "confidence")),
            "pattern",
        )
        pii_values = materialise(
            trusted_edges.groupBy("value").agg(F.max("confidence").alias("confidence"))
        )
        # Check convergence on the total score: scores only increase, and an increase can make a
        # pattern trusted even when no new value is discovered.
        prev_total = total
        total = pii_values.agg(F.sum("confidence")).first()[0] or 0.0
        if math.isclose(total, prev_total):
            break
    return pii_values


def _find_pii_spans(
    docs: DataFrame, config: BootstrapConfig, known: DataFrame | None
) -> DataFrame:
    """Return the mentions of seeds and discovered values, each with its ``confidence``."""
    mentions = materialise(extract_mentions(docs))
    is_seed = col("is_seed")
    mentions = mentions.withColumn("is_seed", col("kind") != DISCOVERED_PII_TYPE)
    if known is not None:
        known_values = known.select(
            col("value").cast("string"), lit(True).alias("is_known")
        )
        flagged = lookup_join(
            mentions, materialise(known_values.distinct()), "value", "left"
        )
        mentions = flagged.withColumn("is_seed", coalesce("is_known", is_seed)).drop(
            "is_known"
        )
    discovered = lookup_join(
        mentions.filter(~is_seed), discover_identifiers(mentions, config), "value"
    )
    return (
        mentions.filter(is_seed)
        .withColumn("confidence", lit(1.0))
        .unionByName(discovered)
    )


def _find_regex_matches(kind: str, shape: str) -> Column:
    """Return the matches of the regex ``shape`` and the surrounding gaps, used to derive offsets."""
    return struct(
        lit(kind).alias("kind"),
        regexp_extract_all("text", lit(shape), 0).alias("values"),
        split("text", shape).alias("gaps"),
    )


def _is_valid_match() -> Column:
    """Validate IPs (octets up to 255), cards (16-19 digits, Luhn check) and phones (8-15 digits)."""
    kind = col("kind")
    digits = regexp_replace("value", "[^0-9]", "")
    octet_regex = r"^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    return (
        when(
            kind == "ip",
            forall(split("value", r"\."), lambda octet: octet.rlike(octet_regex)),
        )
        .when((kind == "card") & length(digits).between(16, 19), _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(8, 15))
        .otherwise(kind != "card")
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = regexp_extract_all(reverse(digits), lit("[0-9]"), 0)
    terms = transform(
        reversed_digits, lambda digit, index: digit.cast("int") * (1 + index % 2)
    )
    checksum = aggregate(
        terms, lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
    )
    return checksum % 10 == 0


def _build_context_patterns() -> Column:
    """Build a mention's context patterns, with ``_`` in place of the value.

    The contexts are the previous word, the previous two, the next two, and one word on each side.
    """

    def tokenize(col_name: str) -> Column:
        normalised = regexp_replace(lower(col_name), "[0-9]+", "0")
        return regexp_extract_all(normalised, lit(r"\S+"), 0)

    prev_1, prev_2 = (try_element_at(tokenize("before"), lit(-n)) for n in (1, 2))
    next_1, next_2 = (try_element_at(tokenize("after"), lit(n)) for n in (1, 2))
    space, placeholder = lit(" "), lit(" _ ")
    patterns = [
        concat(prev_1, placeholder),
        concat(prev_2, space, prev_1, placeholder),
        concat(placeholder, next_1, space, next_2),
        concat(prev_1, placeholder, next_1),
    ]
    return array_compact(array(*patterns))


def _build_redactions(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping spans into redactions.

    ``marks`` holds each redaction's kind and the range of unmasked text before it. ``rest`` is the
    offset of the text after the last redaction.
    """
    doc_window = Window.partitionBy("key").orderBy("start", desc("end"), "kind")
    prev_end = F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("reached", coalesce(prev_end, lit(0)))
    redaction = when(col("start") >= col("reached"), struct("reached", "start", "kind"))
    redactions = sort_array(collect_list(redaction)).alias("marks")
    return spans.groupBy("key").agg(redactions, F.max("end").alias("rest"))


def _apply_redactions(text: Column) -> Column:
    """Apply the redactions in ``marks`` to the text.

    The text is split into blocks because each substring call scans from the start of its input.
    """

    def redact_blocks(blocks: Column) -> Column:
        def build_segment(redaction: Column) -> Column:
            block_indices = sequence(
                *(floor(n / _BLOCK_CHARS) for n in (redaction.reached, redaction.start))
            )
            block_text = array_join(
                transform(block_indices, lambda n: get(blocks, n.cast("int"))), ""
            )
            prefix = substring(
                block_text,
                redaction.reached % _BLOCK_CHARS + 1,
                redaction.start - redaction.reached,
            )
            return concat(prefix, lit("["), upper(redaction.kind), lit("]"))

        return array_join(transform("marks", build_segment), "")

    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    return concat(
        transform(array(blocks), redact_blocks)[0], substr(text, col("rest") + 1)
    )
