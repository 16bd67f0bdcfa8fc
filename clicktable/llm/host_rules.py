"""Quality rules for documents, and verdicts on the hosts that they come from. Only built-in functions are used.

A host whose documents mostly break the rules is rejected whole. Its failure rate is first shrunk towards that of
the corpus, so that a host is not condemned on a document or two.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktable.llm.corpus import WORD_PATTERN, evaluate_once, text_or_empty, words
from clicktable.llm.shuffles import join_groups
from clicktable.sources.storage import materialize

# Characters typical of markup and spam.
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityThresholds:
    """A document fails if it is too short or exceeds a percentage, and a host by its shrunk failure rate."""

    min_words: int = 20
    window_words: int = 8
    max_repeated_words_percent: int = 30
    max_symbols_percent: int = 10
    max_duplicate_lines_percent: int = 60
    max_host_failure_rate: float = 0.5


def extract_host(url: Column) -> Column:
    """The lower-case host of a URL without a leading ``www.``; null if it has none."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(F.trim(url), F.lit("HOST"))), r"^www\.", ""
    )


def apply_host_rules(
    docs: DataFrame, host: Column, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """One row for each row of ``docs``: its ``document_signals``, its host's verdict, and ``kept`` if both are good.

    A null text is empty and too short. Documents without a host share one. Repeated rows count as often as they
    occur, a null id is carried along, a value exactly at a limit passes, and other columns are ignored. Texts are
    counted whole however long, and no documents give no rows.
    """
    signals = materialize(compute_document_signals(docs, host, rules))
    judged = join_groups(
        signals, classify_hosts(signals, rules), "host", "host_documents", ["doc_id"]
    )
    return judged.withColumn("kept", ~F.col("failed") & ~F.col("host_rejected"))


def compute_document_signals(
    docs: DataFrame, host: Column, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Count what the rules look at in each whole text.

    ``base_failed`` tells that it is too short or repeats itself, and ``failed`` that it breaks any rule.
    """
    text = text_or_empty()

    def word_counts(found: Column) -> Column:
        return F.struct(
            F.size(found).alias("n_words"),
            F.length(F.array_join(found, "")).alias("word_chars"),
            _count_repeated_ngram_words(found, rules.window_words).alias(
                "n_repeat_words"
            ),
        )

    def line_counts(lines: Column) -> Column:
        return F.struct(
            F.size(lines).alias("n_lines"),
            F.size(F.array_distinct(lines)).alias("distinct_lines"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    of_words = evaluate_once(words(text), word_counts)
    of_lines = evaluate_once(lines, line_counts)
    counts = F.struct(of_words.alias("w"), of_lines.alias("l"))
    symbols = F.regexp_count(text, F.lit(f"[{SYMBOLS}]"))
    # A generator computes its argument once, however many columns are taken from it.
    counted = docs.select(
        "doc_id",
        host.alias("host"),
        symbols.alias("n_symbols"),
        F.inline(F.array(counts)),
    )
    signals = counted.select(
        "doc_id",
        "host",
        *(
            F.col(f"w.{name}").cast("long").alias(name)
            for name in ("n_words", "word_chars", "n_repeat_words")
        ),
        F.col("n_symbols").cast("long"),
        F.col("l.n_lines").cast("long").alias("n_lines"),
        (F.col("l.n_lines") - F.col("l.distinct_lines"))
        .cast("long")
        .alias("n_dup_lines"),
    )

    def exceeds(part: str, percent: int, whole: str) -> Column:
        return 100 * F.col(part) > percent * F.col(whole)

    repetitive = exceeds("n_repeat_words", rules.max_repeated_words_percent, "n_words")
    base_failed = (F.col("n_words") < rules.min_words) | repetitive
    cluttered = exceeds("n_symbols", rules.max_symbols_percent, "word_chars")
    padded = exceeds("n_dup_lines", rules.max_duplicate_lines_percent, "n_lines")
    return signals.withColumns(
        {"base_failed": base_failed, "failed": base_failed | cluttered | padded}
    )


def classify_hosts(
    signals: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """For each ``host``: its documents and failures, the posterior mean of its failure rate, and the verdict."""
    hosts = materialize(
        signals.groupBy("host").agg(
            F.count("*").alias("host_documents"),
            F.count_if("failed").alias("host_failures"),
        )
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("host_failures") + alpha) / (F.col("host_documents") + alpha + beta)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution of the hosts' failure rates, by the method of moments for a beta-binomial.

    The prior weighs as much as two documents at least. Where hosts differ no more than chance explains, or
    nothing can tell, it weighs as much as the corpus.
    """
    size = F.col("host_documents").cast("double")
    failures = F.col("host_failures").cast("double")
    moments = hosts.agg(
        F.count("*"),
        *map(F.sum, (size, failures, size * size, failures * failures / size)),
    )
    count, documents, failed, squared_sizes, squared_rates = moments.first()
    if not count:
        return 1.0, 1.0
    mean = failed / documents
    variance = mean * (1 - mean)
    excess = squared_rates - mean * failed - variance * (count - 1)
    possible = variance * (documents - squared_sizes / documents - (count - 1))
    weight = max(
        2.0,
        (
            min(documents, possible / excess - 1)
            if excess > 0 and possible > 0
            else documents
        ),
    )
    return mean * weight, (1 - mean) * weight


def _count_repeated_ngram_words(found: Column, width: int) -> Column:
    """How many words lie in a window of ``width`` words that the text holds twice, by 64-bit hashes of the windows."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, no: F.least(start - F.get(starts, no - 1), F.lit(width)),
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, no: Column) -> Column:
            return window["hash"].isin(
                F.get(ordered, no - 1)["hash"], F.get(ordered, no + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def count(windows: Column) -> Column:
        ordered = F.sort_array(
            F.transform(
                windows, lambda key, no: F.struct(key.alias("hash"), no.alias("start"))
            )
        )
        all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_differ, 0).otherwise(
            evaluate_once(evaluate_once(ordered, repeated_starts), covered)
        )

    return F.when(F.size(found) <= width, 0).otherwise(
        evaluate_once(_hash_ngrams(found, width), count)
    )


def _hash_ngrams(found: Column, width: int) -> Column:
    """A hash for each window, made of those of two windows half as wide."""
    if width == 1:
        return F.transform(found, lambda word: F.xxhash64(word))
    shift = width // 2

    def widen(halves: Column) -> Column:
        later = F.slice(halves, shift + 1, F.size(halves))
        return F.transform(later, lambda half, no: F.xxhash64(F.get(halves, no), half))

    return evaluate_once(_hash_ngrams(found, width - shift), widen)
