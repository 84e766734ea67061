"""Classify pages by URL using explicit rules, falling back to a naive Bayes model over the words in the URL.

Names such as "freecasinobets" are segmented into words by Viterbi search under a unigram model. Both models are
stored as DataFrames and applied with joins, so their vocabularies can cover the entire crawl.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import islice
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import or_zero
from fleetgauge.llm.batches import Batches, slice_batches
from fleetgauge.llm.frames import skew_aware_join, text_or_empty
from fleetgauge.operators.joins import join_summaries
from fleetgauge.workspace import stage

ALLOW, BLOCK = "allow", "block"
# Words that weakly label a host as gambling, adult content, drug spam or advertising to bootstrap the model.
SEED_WORDS = (
    *("bets", "betting", "casino", "gambling", "jackpot", "poker"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "malware", "phishing", "spam", "warez"),
)
MAX_WORD_CHARS = 24

# Minimum relative frequency of a seed word, so that segmentation finds it even if it appears on no page.
_SEED_SHARE = 1e-5
_SUBSTRINGS_PER_BATCH = 100_000
_NON_LETTER_PATTERN = r"\P{L}+"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching URLs whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), seed_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Classify each (page_id, url, html) row as allowed or blocked.

    Returns the columns page_id, host, path, rule, verdict, host_words and block_probability.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is lowercased (ASCII only); the path
    continues up to ``?`` or ``#``. The longest matching rule applies, and block rules take precedence in a tie. If no
    rule matches, a page is blocked when its predicted block probability exceeds 0.5.

    The model is weakly supervised: a host is labelled as blocked if it contains a seed word, and as allowed otherwise.
    Each host has the same total weight, divided among its pages, so large sites do not dominate.

    A URL that is null or lacks ``://`` has an empty host and path and is scored by the prior alone. Null html
    contributes no words. URLs are not truncated. Null ids and duplicate rows are classified normally, and empty input
    returns no rows.
    """
    urls = stage(pages.select("page_id", *split_url(text_or_empty("url"))))
    # Segment and score each distinct host and path once. They cannot collide, as only paths start with a slash.
    url_parts = (
        urls.select(F.explode(F.array("host", "path")).alias("part"))
        .groupBy("part")
        .count()
    )
    url_parts = stage(
        _with_words(stage(url_parts), count_words(pages, urls), seed_words)
    )
    weights, prior_log_odds = _fit_naive_bayes(urls, url_parts, seed_words)

    evidence = skew_aware_join(
        url_parts.select("part", F.explode("words").alias("word")),
        weights,
        "word",
        "part",
    )
    evidence = evidence.groupBy("part").agg(F.sum("weight").alias("evidence"))
    scored_parts = stage(
        url_parts.join(evidence, "part", "left").fillna({"evidence": 0.0})
    )
    for join_key in ("host", "path"):
        prefixed_scores = scored_parts.toDF(
            *[
                join_key if column == "part" else f"{join_key}_{column}"
                for column in scored_parts.columns
            ]
        )
        urls = join_summaries(urls, prefixed_scores, [join_key], f"{join_key}_count")

    log_odds = prior_log_odds + F.col("host_evidence") + F.col("path_evidence")
    rule = _match_longest_rule(rules)
    return urls.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(log_odds > 0, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "host_words",
        F.round(1 / (1 + F.exp(-log_odds)), 9).alias("block_probability"),
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the host and path from a URL."""
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def count_words(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """Build the unigram model by counting words in page text and in hyphenated host labels."""
    page_texts = pages.select(
        F.regexp_replace("html", r"<[^<>]*>|&\w+;", " ").alias("text")
    )
    hyphenated_labels = F.filter(
        F.split("host", r"\."), lambda label: label.contains("-")
    )
    texts = page_texts.union(urls.select(F.array_join(hyphenated_labels, " ")))
    words = texts.select(
        F.explode(F.split(F.lower("text"), _NON_LETTER_PATTERN)).alias("word")
    )
    return (
        words.filter(F.length("word").between(1, MAX_WORD_CHARS))
        .groupBy("word")
        .count()
    )


def segment(name: str, word_counts: Mapping[str, int], total: int) -> list[str]:
    """Return the most probable segmentation of ``name``, given ``word_counts`` from a corpus of ``total`` words.

    An out-of-vocabulary (OOV) word has probability 1 / total, divided by ten for each character. This keeps OOV spans
    of any length from being split.
    """
    word_cost = math.log(total + 1)
    oov_char_cost = math.log(10)
    costs, backpointers = [0.0], [0]
    best_oov = (
        math.inf,
        0,
    )  # Cost of the best segmentation ending in an OOV word, and that word's start index.
    for end in range(1, len(name) + 1):
        best_oov = min(
            (best_oov[0] + oov_char_cost, best_oov[1]),
            (costs[-1] + word_cost + oov_char_cost, end - 1),
        )
        vocab_candidates = [
            (costs[start] + word_cost - math.log(word_counts[name[start:end]]), start)
            for start in range(max(end - MAX_WORD_CHARS, 0), end)
            if name[start:end] in word_counts
        ]
        cost, start = min([best_oov, *vocab_candidates])
        costs.append(cost)
        backpointers.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast. URLs compress so well that file size understates memory use."""
    return df.hint("merge")


def _with_words(
    url_parts: DataFrame, word_counts: DataFrame, seed_words: Sequence[str]
) -> DataFrame:
    """Add a ``words`` column by applying ``segment`` to each run of letters in the host or path."""
    word_counts = stage(word_counts)
    total = word_counts.agg(or_zero(F.sum("count"))).first()[0]
    names = url_parts.select(
        "part",
        F.posexplode(F.split(F.lower("part"), _NON_LETTER_PATTERN)).alias(
            "place", "name"
        ),
    )
    names = names.filter(F.col("name") != "")
    distinct_names = stage(
        names.select("name").distinct().withColumn("name_hash", F.xxhash64("name"))
    )
    # Join each name to the counts of its own substrings only.
    substring_counts = distinct_names.mapInArrow(
        _generate_substrings, "name_hash bigint, word string"
    ).join(word_counts, "word")
    substring_counts = substring_counts.groupBy("name_hash").agg(
        F.collect_list(F.struct("word", "count")).alias("counts")
    )
    seed_counts = dict.fromkeys(seed_words, max(math.ceil(total * _SEED_SHARE), 1))
    segmented = distinct_names.join(substring_counts, "name_hash", "left").mapInArrow(
        partial(
            _segment_names, seeds=seed_counts, total=total + sum(seed_counts.values())
        ),
        "name string, words array<string>",
    )
    ordered_words = F.flatten(
        F.sort_array(F.collect_list(F.struct("place", "words")))["words"]
    )
    words = (
        skew_aware_join(names, segmented, "name", "part")
        .groupBy("part")
        .agg(ordered_words.alias("words"))
    )
    return url_parts.join(words, "part", "left").withColumn(
        "words", F.coalesce("words", F.array())
    )


def _generate_substrings(batches: Batches) -> Batches:
    for batch in batches:
        substrings = (
            (name_hash, name[start:end])
            for name, name_hash in zip(
                batch["name"].to_pylist(), batch["name_hash"].to_pylist()
            )
            for end in range(1, len(name) + 1)
            for start in range(max(end - MAX_WORD_CHARS, 0), end)
        )
        while chunk := set(islice(substrings, _SUBSTRINGS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), ["name_hash", "word"])


def _segment_names(batches: Batches, seeds: Mapping[str, int], total: int) -> Batches:
    for batch in slice_batches(batches, "name"):
        words = []
        for name, substring_counts in zip(
            batch["name"].to_pylist(), batch["counts"].to_pylist()
        ):
            word_counts = Counter(seeds) | Counter(
                {entry["word"]: entry["count"] for entry in substring_counts or []}
            )
            words.append(segment(name, word_counts, total))
        yield pa.record_batch(
            {"name": batch["name"], "words": pa.array(words, pa.list_(pa.string()))}
        )


def _fit_naive_bayes(
    urls: DataFrame, url_parts: DataFrame, seed_words: Sequence[str]
) -> tuple[DataFrame, float]:
    """Fit multinomial naive Bayes and return the block class's per-word log-likelihood ratios and prior log odds.

    Smoothing adds one pseudocount per word, split between the classes in proportion to their sizes. An equal split
    would bias every rare word towards the minority class.
    """
    hosts = urls.filter(F.col("host") != "").groupBy("host").count()
    hosts = hosts.join(
        _prevent_broadcast(url_parts).select(F.col("part").alias("host"), "words"),
        "host",
    )
    has_seed_word = F.arrays_overlap(
        "words", F.lit(list(seed_words)).cast("array<string>")
    )
    hosts = stage(
        hosts.select("host", "count", has_seed_word.cast("int").alias("blocked"))
    )
    examples = join_summaries(urls, hosts, ["host"], "count").withColumn(
        "part", F.explode(F.array("host", "path"))
    )
    sample_weights = {
        BLOCK: F.col("blocked") / F.col("count"),
        ALLOW: (1 - F.col("blocked")) / F.col("count"),
    }
    class_sums = [or_zero(F.sum(label)).alias(label) for label in sample_weights]
    part_weights = examples.withColumns(sample_weights).groupBy("part").agg(*class_sums)
    occurrences = part_weights.join(_prevent_broadcast(url_parts), "part").withColumn(
        "word", F.explode("words")
    )
    word_counts = stage(occurrences.groupBy("word").agg(*class_sums))

    num_blocked, num_hosts = hosts.agg(or_zero(F.sum("blocked")), F.count("*")).first()
    class_totals = word_counts.agg(*class_sums).first()
    likelihoods = {
        label: F.col(label) / (class_totals[label] or 1) + 1 / (sum(class_totals) or 1)
        for label in (BLOCK, ALLOW)
    }
    weights = word_counts.select(
        "word", F.ln(likelihoods[BLOCK] / likelihoods[ALLOW]).alias("weight")
    )
    return weights, math.log((num_blocked + 1) / (num_hosts - num_blocked + 1))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest rule matching a row's host and path, or null if none matches."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule's verdict is {ALLOW} or {BLOCK}, not {invalid_verdicts.pop()}"
        )
    match_exprs = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    ):
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(path)
        match_exprs.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")
                ),
            )
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )
