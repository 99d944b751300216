"""Redact personal data (PII) and the terms that disclose it, using only Spark SQL functions.

Regexes detect the *protected entities*: email and IP addresses, card and phone numbers. Corpus
statistics then identify disclosing terms. An entity ``c`` carries ``IC(c) = -log p(c)`` bits, of
which a term ``t`` discloses ``PMI(c; t) = log(p(c | t) / p(c))``. That leaves ``-log p(c | t)``
bits hidden, where ``p(c | t)`` is the fraction of the term's occurrences in the entity's context
window, and ``p(c)`` is the same fraction for all words. Words inside entities are always redacted
and are excluded from the counts. A term that leaves too few bits hidden is generalised to its
prefix, or removed if the prefix also leaves too few.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    arrays_overlap,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log2,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from txnlab.llm.tables import (
    join_on_row_key,
    broadcast_if_small,
    let,
    row_key,
    sub_array,
    valid_text_or_empty,
)
from txnlab.runtime import materialize_to_parquet

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_TERM_BUCKETS = 1 << 21
# Associate a term with an entity it narrows down to one in four, as a person may have several.
_MIN_ASSOCIATION_BITS = 2.0


@dataclass(frozen=True)
class Detector:
    """Detects one ``kind`` of entity: leftmost matches of ``pattern`` that pass ``is_valid``.

    ``identity`` normalizes a match to its canonical form. Texts not matching ``hint`` are skipped.
    """

    kind: str
    pattern: str
    hint: str = ""
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    weighted_digits = transform(
        split(reverse(_extract_digits(value)), ""), apply_luhn_weight
    )
    passes_luhn = (
        aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit) % 10 == 0
    )
    return length(_extract_digits(value)).between(13, 19) & passes_luhn


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear
# in time and constant in stack depth on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_ip_address
    ),
    Detector(
        "card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card_number, _extract_digits
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        _is_phone_number,
        _extract_digits,
    ),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Configures which entities to protect and when a term counts as disclosing them.

    A term co-occurs with an entity when it is within ``context_words`` of a mention. It must
    co-occur at least ``min_mentions`` times, or once per two mentions if that is lower.

    A term is associated with the entities that co-occur with at least a quarter of its occurrences.
    It discloses them if it reveals half of their combined information content: ``PMI >= IC / 2``.
    ``max_hidden_bits`` replaces both rules with a fixed threshold on the hidden bits per entity.
    A generalised term keeps its first ``stem_letters`` letters.

    A rare word may co-occur with an entity by chance, so a term is redacted corpus-wide only if it
    occurs at least ``min_mentions`` more times near its entities than elsewhere (with a fixed
    threshold: at least ``min_mentions`` times near one of them). Otherwise it is redacted only in
    documents that mention one of those entities.
    """

    detectors: Sequence[Detector] = DETECTORS
    context_words: int = 8
    min_mentions: int = 2
    max_hidden_bits: float | None = None
    stem_letters: int = 3


DEFAULT_POLICY = RedactionPolicy()


def find_disclosing_terms(
    docs: DataFrame, policy: RedactionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return ``(term, hidden_bits, replacement)`` for each corpus term that discloses an entity."""
    return _find_disclosures(docs, policy).drop("only_with")


def _find_disclosures(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the columns of ``find_disclosing_terms`` plus ``only_with``.

    ``only_with`` limits redaction to documents that mention those entities; null means corpus-wide.
    """
    term, text = col("term"), col("text")
    texts = docs.select(valid_text_or_empty().alias("text"))

    def stem(word: Column) -> Column:
        return concat(substring(word, 1, policy.stem_letters), lit("*"))

    words = texts.select(explode(_extract_non_entity_words(text, policy)).alias("word"))
    term_counts = materialize_to_parquet(
        words.groupBy(lower("word").alias("term")).count(), "term-counts"
    )
    occurrences = (
        term_counts.select(explode(array(term, stem(term))).alias("term"), "count")
        .groupBy("term")
        .agg(F.sum("count").alias("n_anywhere"))
    )
    mentions = materialize_to_parquet(
        texts.select(inline(_extract_contexts(text, policy))), "entity-mentions"
    )
    entity_counts = materialize_to_parquet(
        mentions.groupBy("entity").agg(
            count("*").alias("n_mentions"), F.sum(size("context")).alias("n_context")
        ),
        "entity-counts",
    )
    context_terms = concat("context", transform("context", stem))
    cooccurrences = materialize_to_parquet(
        mentions.select("entity", explode(context_terms).alias("term"))
        .groupBy("entity", "term")
        .agg(count("*").alias("n_near"))
        .join(broadcast_if_small(entity_counts), "entity")
        .filter(
            col("n_near") >= least(lit(policy.min_mentions), col("n_mentions") / 2)
        ),
        "entity-terms",
    )
    # Group entities by co-occurrence count so that a frequent term adds few rows to the join.
    term_stats = (
        cooccurrences.groupBy("term", "n_near")
        .agg(count("*").alias("n_entities"), F.sum("n_context").alias("n_context"))
        .join(occurrences, "term")
    )
    n_words = term_counts.agg(F.sum("count")).first()[0] or 1
    risky_terms = materialize_to_parquet(
        _find_risky_terms(term_stats, n_words, policy), "disclosing-terms"
    )
    entity_scoped_terms = (
        _join_terms(cooccurrences, risky_terms.filter(~col("everywhere")))
        .filter(col("n_near") >= col("least_near"))
        .groupBy("term")
        .agg(collect_list("entity").alias("only_with"))
    )
    risky_stems = risky_terms.select(term.alias("risky_stem"))
    replacement = when(col("risky_stem").isNull(), stem(term)).otherwise("")
    return (
        risky_terms.filter(~term.endswith("*"))
        .join(risky_stems, stem(term) == col("risky_stem"), "left")
        .select("term", "hidden_bits", replacement.alias("replacement"))
        .join(entity_scoped_terms, "term", "left")
    )


def sanitize(docs: DataFrame, policy: RedactionPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``spans`` and ``sanitized``, the text with every span replaced, to ``docs``.

    A span is ``(kind, start, end, replacement)``, in code points with an exclusive end. Entities
    come first, ordered by detector and then start, and are replaced by a placeholder such as
    ``[EMAIL]``. Disclosing terms follow with kind ``term``, in the documents ``policy`` selects.
    Overlapping spans are all removed, and only the first one's replacement is inserted.

    A null or empty text yields no spans and an empty string. Duplicate rows all count towards the
    statistics, ids may be null, and existing ``spans`` and ``sanitized`` columns are overwritten.
    """
    terms = materialize_to_parquet(_find_disclosures(docs, policy), "term-replacements")
    word_positions = (
        docs.select(row_key(), "text")
        .select(
            "row",
            posexplode(split(valid_text_or_empty(), _SEPARATOR_PATTERN)).alias(
                "place", "word"
            ),
        )
        .select("row", "place", lower("word").alias("term"))
    )
    match_struct = struct("place", "replacement", "only_with")
    term_matches = (
        _join_terms(word_positions, terms)
        .groupBy("row")
        .agg(array_sort(collect_set(match_struct)).alias("spans"))
    )

    def build_spans(text: Column) -> Column:
        entity_spans = _run_detectors(
            text,
            policy,
            lambda detector: _find_entity_spans(text, detector, _make_placeholder),
        )
        term_spans = _find_term_spans(
            text, _filter_applicable_terms(text, col("spans"), policy)
        )
        return concat(
            entity_spans, when(col("spans").isNotNull(), term_spans).otherwise(array())
        )

    annotated = join_on_row_key(
        docs, materialize_to_parquet(term_matches, "term-places")
    ).withColumn("spans", let(valid_text_or_empty(), build_spans))
    redacted_text = when(
        size("spans") > 0, _replace_spans(valid_text_or_empty(), col("spans"))
    )
    return annotated.withColumn(
        "sanitized", redacted_text.otherwise(valid_text_or_empty())
    )


def _find_risky_terms(
    term_stats: DataFrame, n_words: int, policy: RedactionPolicy
) -> DataFrame:
    """Return ``(term, hidden_bits, least_near, everywhere)`` for disclosing terms and stems.

    A term discloses the entities it co-occurs with at least ``least_near`` times.
    """
    hidden_bits = log2(col("n_anywhere") / col("n_near"))
    agg_exprs = F.min(hidden_bits).alias("hidden_bits"), F.min("n_near").alias(
        "least_near"
    )
    if policy.max_hidden_bits is not None:
        return (
            term_stats.filter(hidden_bits <= policy.max_hidden_bits)
            .groupBy("term")
            .agg(
                *agg_exprs, (F.max("n_near") >= policy.min_mentions).alias("everywhere")
            )
        )

    n_total = F.max("n_anywhere")
    n_near = least(F.sum(col("n_near") * col("n_entities")), n_total)
    information_content = log2(n_words / least(F.sum("n_context"), lit(n_words)))
    is_disclosing = log2(n_total / n_near) <= information_content / 2
    is_corpus_wide = n_near - (n_total - n_near) >= policy.min_mentions
    return (
        term_stats.filter(hidden_bits <= _MIN_ASSOCIATION_BITS)
        .groupBy("term")
        .agg(
            *agg_exprs,
            is_corpus_wide.alias("everywhere"),
            is_disclosing.alias("discloses"),
        )
        .filter("discloses")
        .drop("discloses")
    )


def _join_terms(df: DataFrame, terms: DataFrame) -> DataFrame:
    bucket = pmod(xxhash64("term"), lit(_TERM_BUCKETS)).alias("bucket")
    return (
        df.withColumn("bucket", bucket)
        # Broadcast at most _TERM_BUCKETS bucket ids to prune non-matching words before the shuffle.
        .join(broadcast(terms.select(bucket).distinct()), "bucket", "left_semi").join(
            terms, "term"
        )
    )


def _filter_applicable_terms(
    text: Column, terms: Column, policy: RedactionPolicy
) -> Column:
    """Keep the ``terms`` that are redacted corpus-wide or disclose an entity in ``text``."""

    def filter_terms(entities: Column) -> Column:
        def is_applicable(term: Column) -> Column:
            return term["only_with"].isNull() | arrays_overlap(
                term["only_with"], entities
            )

        return F.filter(terms, is_applicable)

    return let(
        array_distinct(transform(_find_mentions(text, policy), _hash_entity)),
        filter_terms,
    )


def _run_detectors(
    text: Column, policy: RedactionPolicy, find_spans: Callable[[Detector], Column]
) -> Column:
    return concat(
        *(
            when(text.rlike(detector.hint), find_spans(detector)).otherwise(array())
            for detector in policy.detectors
        )
    )


def _split_by_pattern(text: Column, pattern: str) -> Column:
    """Return a struct of the regex ``matches`` and the ``gaps`` before, between and after them."""
    matches = regexp_extract_all(text, lit(pattern), 0)
    return struct(matches.alias("matches"), split(text, pattern).alias("gaps"))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of non-negative values by stride doubling, in O(n log n)."""
    n_steps = ceil(log2(size(values) + 1)).cast("int")
    strides = transform(
        sequence(lit(0), n_steps), lambda step: F.pow(2, step).cast("int")
    )

    def apply_stride(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return aggregate(strides, values, apply_stride)


def _find_match_ends(segments: Column) -> Column:
    increments = transform(
        segments["matches"],
        lambda match, i: length(segments["gaps"][i]) + length(match),
    )
    return let(increments, lambda lengths: _prefix_scan(lengths, lambda x, y: x + y))


def _make_span(kind: str, start: Column, end: Column, replacement: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        start.alias("start"),
        end.alias("end"),
        replacement.alias("replacement"),
    )


def _make_placeholder(detector: Detector, match: Column) -> Column:
    return lit(f"[{detector.kind.upper()}]")


def _identity(detector: Detector, match: Column) -> Column:
    return detector.identity(match)


def _find_entity_spans(
    text: Column,
    detector: Detector,
    make_replacement: Callable[[Detector, Column], Column],
) -> Column:
    def build_spans(segments: Column) -> Column:
        def to_span(match: Column, end: Column) -> Column:
            span = _make_span(
                detector.kind,
                end - length(match),
                end,
                make_replacement(detector, match),
            )
            return when(detector.is_valid(match), span)

        return array_compact(
            zip_with(segments["matches"], _find_match_ends(segments), to_span)
        )

    return let(_split_by_pattern(text, detector.pattern), build_spans)


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        longest_first = (-span["end"]).alias("rank")
        return struct(span["start"].alias("start"), longest_first, span.alias("span"))

    return sort_array(transform(spans, with_sort_key))["span"]


def _find_mentions(text: Column, policy: RedactionPolicy) -> Column:
    """Return all entity spans sorted by position, with the normalized entity as ``replacement``."""
    spans = _run_detectors(
        text, policy, lambda detector: _find_entity_spans(text, detector, _identity)
    )
    return _sort_spans(spans)


def _hash_entity(mention: Column) -> Column:
    return xxhash64(mention["kind"], mention["replacement"])


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _extract_gap_words(text: Column, mentions: Column) -> Column:
    """Return the word arrays before, between and after ``mentions``; empty where they overlap."""

    def tokenize_gaps(characters: Column, max_ends: Column) -> Column:
        def tokenize_gap(i: Column) -> Column:
            start = coalesce(get(max_ends, i - 1), lit(0))
            end = coalesce(get(mentions, i)["start"], size(characters))
            return _extract_words(array_join(sub_array(characters, start, end), ""))

        return transform(sequence(lit(0), size(mentions)), tokenize_gap)

    max_ends = let(mentions["end"], lambda ends: _prefix_scan(ends, greatest))
    return let(
        split(text, ""),
        lambda characters: let(max_ends, lambda ends: tokenize_gaps(characters, ends)),
    )


def _extract_non_entity_words(text: Column, policy: RedactionPolicy) -> Column:
    """Return the words outside all entity spans."""

    def tokenize(mentions: Column) -> Column:
        gap_words = flatten(_extract_gap_words(text, mentions))
        return when(size(mentions) > 0, gap_words).otherwise(_extract_words(text))

    return let(_find_mentions(text, policy), tokenize)


def _extract_contexts(text: Column, policy: RedactionPolicy) -> Column:
    """Return ``(entity, context)`` per mention: the entity hash and the terms on both sides.

    A word near several mentions of the same entity is assigned to the first, so it is counted once.
    """
    radius = policy.context_words

    def locate_mention(mention: Column, word_offset: Column) -> Column:
        return struct(_hash_entity(mention).alias("entity"), word_offset.alias("place"))

    def slice_windows(positions: Column, words: Column) -> Column:
        def slice_window(current: Column, i: Column) -> Column:
            previous = get(positions, i - 1)
            previous_end = when(
                previous["entity"] == current["entity"], previous["place"] + radius
            )
            start = greatest(current["place"] - radius, previous_end, lit(0))
            window = sub_array(
                words, start, least(current["place"] + radius, size(words))
            )
            terms = transform(window, lambda word: lower(word))
            return struct(current["entity"].alias("entity"), terms.alias("context"))

        return transform(positions, slice_window)

    def build_contexts_from_gaps(mentions: Column, gaps: Column) -> Column:
        gap_sizes = transform(gaps, lambda gap: size(gap))
        word_offsets = let(
            gap_sizes, lambda sizes: _prefix_scan(sizes, lambda x, y: x + y)
        )
        return let(
            sort_array(
                zip_with(
                    mentions, F.slice(word_offsets, 1, size(mentions)), locate_mention
                )
            ),
            lambda positions: let(
                flatten(gaps), lambda words: slice_windows(positions, words)
            ),
        )

    def build_contexts(mentions: Column) -> Column:
        contexts = let(
            _extract_gap_words(text, mentions),
            lambda gaps: build_contexts_from_gaps(mentions, gaps),
        )
        return when(size(mentions) > 0, contexts)

    return let(_find_mentions(text, policy), build_contexts)


def _find_term_spans(text: Column, terms: Column) -> Column:
    """Return the character spans of ``terms``, whose ``place`` field is a word index in ``text``."""

    def build_spans(segments: Column, separator_ends: Column) -> Column:
        def to_span(term: Column) -> Column:
            start = coalesce(get(separator_ends, term["place"] - 1), lit(0))
            end = start + length(segments["gaps"][term["place"]])
            return _make_span("term", start, end, term["replacement"])

        return transform(terms, to_span)

    return let(
        _split_by_pattern(text, _SEPARATOR_PATTERN),
        lambda segments: let(
            _find_match_ends(segments), lambda ends: build_spans(segments, ends)
        ),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    def rebuild_text(
        characters: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def get_gap_start(i: Column) -> Column:
            return coalesce(get(max_ends, i - 1), lit(0))

        def get_gap_text(i: Column, end: Column) -> Column:
            return array_join(sub_array(characters, get_gap_start(i), end), "")

        def render_span(span: Column, i: Column) -> Column:
            replaced = concat(get_gap_text(i, span["start"]), span["replacement"])
            return when(span["start"] >= get_gap_start(i), replaced)

        redacted_prefix = array_join(transform(sorted_spans, render_span), "")
        return concat(
            redacted_prefix, get_gap_text(size(sorted_spans), size(characters))
        )

    def replace_sorted_spans(characters: Column, sorted_spans: Column) -> Column:
        max_ends = let(sorted_spans["end"], lambda ends: _prefix_scan(ends, greatest))
        return let(max_ends, lambda ends: rebuild_text(characters, sorted_spans, ends))

    sorted_spans_expr = _sort_spans(spans)
    return let(
        split(text, ""),
        lambda characters: let(
            sorted_spans_expr,
            lambda sorted_spans: replace_sorted_spans(characters, sorted_spans),
        ),
    )
