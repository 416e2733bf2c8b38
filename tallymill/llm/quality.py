"""Document quality scoring using only built-in DataFrame functions.

Two heuristics reject short and repetitive texts. The rest are scored by the log-likelihood ratio of
their hashed unigrams and bigrams under multinomial models of trusted documents and of the raw
corpus, as in Xie et al., "Data Selection for Language Models via Importance Resampling" (2023),
but averaged per n-gram and using a fixed threshold instead of resampling. Text is never shuffled.
"""

import math
import string
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import let
from tallymill.llm.documents import sanitized_text
from tallymill.llm.sampling import draw
from tallymill.sources.scratch import unique_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Java regex checks an enumerated character class in one lookup; ranges are several times slower.
_BLANKS = "".join(rf"\x{code:02X}" for code in range(ord(" ") + 1))
_PUNCTUATION = "".join(rf"\{char}" for char in string.punctuation)
# Runs of ASCII punctuation are separate tokens because leftover markup signals low-quality text.
_TOKEN = f"[^{_BLANKS}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"
_WINDOW_WORDS = 3
_POSITION_BITS = 31


def fit_log_ratios(
    docs: DataFrame,
    trusted_df: DataFrame,
    num_buckets: int = 1 << 14,
    smoothing: float = 10.0,
    max_trusted: int = 500_000,
) -> list[float]:
    """Return each hash bucket's log probability ratio of trusted documents to all ``docs``.

    ``trusted_df`` has a ``doc_id`` per trusted document. At most ``max_trusted`` ids are sampled by
    hash to bound the broadcast size; the raw counts always cover every document. Both multinomials
    give the same relative weight to a uniform prior, ``smoothing`` trusted counts per bucket, so
    rare n-grams have negligible effect. Without trusted text, all ratios are 0.
    """
    trusted_ids_df = trusted_df.select("doc_id").dropna().distinct()
    sample_df = draw(trusted_ids_df, max_trusted, F.xxhash64("doc_id")).withColumn(
        "trusted", F.lit(True)
    )
    labeled_df = docs.select("doc_id", "text").join(
        F.broadcast(sample_df), "doc_id", "left"
    )
    # Explode to one row per token so hashing uses codegen; inside an array it would be interpreted.
    tokenized_df = labeled_df.select("trusted", _tokenize().alias("all"))
    token_pairs = F.arrays_zip("all", F.slice("all", 2, F.size("all")))
    pairs_df = tokenized_df.select(
        "trusted", F.inline(token_pairs).alias("own", "next")
    )
    buckets = _ngram_buckets(
        F.hash("own"), F.when(F.isnotnull("next"), F.hash("next")), num_buckets
    )
    features_df = pairs_df.select(
        "trusted", F.stack(F.lit(2), *buckets).alias("bucket")
    )
    by_bucket = features_df.dropna(subset="bucket").groupBy("bucket")
    counts = by_bucket.agg(F.count("trusted"), F.count("*")).collect()
    trusted_fraction = sum(row[1] for row in counts) / max(
        1, sum(row[2] for row in counts)
    )
    log_ratios = [0.0] * num_buckets
    for bucket, trusted_count, raw_count in counts:
        log_ratios[bucket] = math.log(
            (trusted_count + smoothing) / (raw_count * trusted_fraction + smoothing)
        )
    return log_ratios


def score_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    threshold: float = -0.1,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the :func:`with_text_statistics` columns, plus ``base_failed``, ``score`` and ``kept``.

    ``base_failed`` flags too few words or too many repeated words. ``score`` is the mean of
    ``log_ratios`` over the text's n-grams, or 0 if it has none. A document is kept unless it fails
    those checks or scores below ``threshold``; the default requires clear evidence of low quality.
    Null and empty texts fail, and each row's result depends only on its text.
    """
    # One string literal is constant-folded to an array; a literal per bucket would be slow to plan.
    ratio_lookup = F.split(
        F.lit(",".join(f"{ratio:.5f}" for ratio in log_ratios)), ","
    ).cast("array<double>")

    def sum_ngram_ratios(token_hash: Column, next_hash: Column) -> Column:
        unigram, bigram = _ngram_buckets(token_hash, next_hash, len(log_ratios))
        return ratio_lookup[unigram] + F.coalesce(ratio_lookup[bigram], F.lit(0.0))

    def mean_log_ratio(hashes: Column) -> Column:
        token_scores = F.zip_with(
            hashes, F.slice(hashes, 2, F.size(hashes)), sum_ngram_ratios
        )
        total = F.aggregate(token_scores, F.lit(0.0), lambda acc, x: acc + x)
        return total / F.greatest(2 * F.size(hashes) - 1, F.lit(1))

    score = let(F.transform(_tokenize(), lambda token: F.hash(token)), mean_log_ratio)
    word_count = F.col("n_words")
    base_failed = (word_count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * word_count
    )
    scored_df = with_text_statistics(docs).withColumns(
        {"base_failed": base_failed, "score": score}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= threshold)
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add five count columns, all 0 for null text.

    ``n_words`` and ``word_chars`` count words and their code points. ``n_symbols`` counts markup
    characters, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by any three-word window that occurs more than once.
    """
    words_col = unique_name("words")
    windows_col = unique_name("windows")
    nonblank_lines = F.filter(
        F.split(sanitized_text(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    without_symbols = reduce(F.replace, map(F.lit, SYMBOLS), sanitized_text())
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.array_join(words_col, "")),
        "n_symbols": F.octet_length(sanitized_text()) - F.octet_length(without_symbols),
        "n_dup_lines": let(
            nonblank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": let(
            F.col(words_col),
            lambda words: _count_repeated_words(words, F.col(windows_col)),
        ),
    }
    # A downstream filter inlines these columns, so array lambdas access them only through ``let``.
    return (
        docs.withColumn(words_col, _words())
        .withColumn(windows_col, F.sort_array(let(F.col(words_col), _hashed_windows)))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop(words_col, windows_col)
    )


def _words() -> Column:
    """Return the matches of ``WORD_PATTERN``. A single-character split skips the regex engine."""
    return F.array_remove(
        F.split(F.regexp_replace(sanitized_text(), r"[\x09-\x0D]", " "), " "), ""
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(sanitized_text(), F.lit(_TOKEN), 0)


def _ngram_buckets(
    token_hash: Column, next_hash: Column, num_buckets: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram buckets; the latter is null if there is no next token."""
    bigram_bucket = F.when(
        next_hash.isNotNull(), F.pmod(F.hash(token_hash, next_hash), num_buckets)
    )
    return F.pmod(token_hash, num_buckets), bigram_bucket


def _word_window(words: Column, start: Column) -> list[Column]:
    return [
        words[start + offset if offset else start] for offset in range(_WINDOW_WORDS)
    ]


def _hashed_windows(words: Column) -> Column:
    """Pack each window into a long with its hash in the high bits and position in the low bits."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )

    def pack_window(_: Column, start: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(*_word_window(words, start)), _POSITION_BITS) + start
        )

    return F.transform(first_words, pack_window)


def _filter_adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of ``sorted_items`` that share a ``key`` with an adjacent element."""

    def keep_duplicates(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, i: key(item).isin(
                *(key(F.get(items, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(sorted_items, keep_duplicates)


def _count_repeated_words(words: Column, hashed_windows: Column) -> Column:
    """Count words in repeated windows, prefiltering by sorted hash before comparing the text."""

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *_word_window(words, start)).alias("words"),
            start.alias("at"),
        )

    candidates = _filter_adjacent_duplicates(
        hashed_windows, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    duplicates = _filter_adjacent_duplicates(
        F.sort_array(F.transform(candidates, unpack_window)),
        lambda window: window.words,
    )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    # Referencing the windows twice prevents Spark from inlining them, so their sort uses codegen.
    repeat_count = let(F.sort_array(duplicates["at"]), count_covered_words)
    return F.when(F.size(hashed_windows) > 1, repeat_count).otherwise(0)
