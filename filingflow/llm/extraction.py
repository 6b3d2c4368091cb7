"""Extract the main text of web pages as the highest-scoring contiguous span of tokens.

Words have positive scores and tags negative ones, so the best span is where text is dense. The
weights are learnt from labelled pages. See Pasternack and Roth, "Extracting Article Text from the
Web with Maximum Subsequence Segmentation" (2009).
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.functions.evaluation import evaluate_once
from filingflow.llm.arrays import slice_texts
from filingflow.llm.columns import or_empty
from filingflow.llm.html_tokens import (
    FURNITURE,
    INLINE,
    INSET,
    LINK_TEXT,
    PROSE,
    TEXT,
    tokenize,
)
from filingflow.sources.rowwise import expand_rows

# Additional token kinds: uncommon tags, and text before or after a page's ``article`` elements.
_OTHER_TAG, _STRAY_TEXT = "#tag", "#stray"

WORD_KINDS = frozenset((TEXT, LINK_TEXT, _STRAY_TEXT))

# Prior probability that a token of each kind is inside an article.
_PRIOR_SHARES = {
    **dict.fromkeys(INLINE, 0.98),
    **dict.fromkeys((*PROSE, INSET), 0.97),
    **dict.fromkeys(
        "dd dl dt figcaption figure hr li ol table tbody td th tr ul".split(), 0.95
    ),
    **dict.fromkeys(("article", "div", "header", "main", "section", _OTHER_TAG), 0.6),
    "a": 0.7,
    FURNITURE: 0.7,
    _STRAY_TEXT: 0.05,
    LINK_TEXT: 0.3,
    TEXT: 0.9,
}
_PRIOR_TOKENS = 20

# Penalty for a tag that is never inside an article. A word that always is scores 1.
_TAG_COST = 8.0

# Used to estimate word counts for writing systems without spaces.
_CHARACTERS_PER_WORD = 10

_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")


@dataclass(frozen=True)
class TokenWeights:
    """The fraction of tokens of each kind that occur inside an article."""

    shares: Mapping[str, float] = field(default_factory=_PRIOR_SHARES.copy)

    def scores(self) -> dict[str, float]:
        """Return the score per word or tag for each token kind."""
        return {
            kind: share if kind in WORD_KINDS else -_TAG_COST * (1 - share)
            for kind, share in self.shares.items()
        }


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Derive training labels from the pages that have exactly one ``article`` element.

    Each row has the ``html`` and the ``begin`` and ``end`` code point offsets of the element's
    content.
    """
    before, inside, after = (F.get("pieces", index) for index in range(3))
    begin = F.length(before) + 1
    return (
        pages.select(
            "html", evaluate_once(pieces=F.split("html", r"<(?=/?(?i:article)[\s>])"))
        )
        .filter(
            (F.size("pieces") == 3) & ~inside.startswith("/") & after.startswith("/")
        )
        .select("html", begin.alias("begin"), (begin + F.length(inside)).alias("end"))
    )


def fit_token_weights(labelled: DataFrame, sample_size: int = 10_000) -> TokenWeights:
    """Fit weights on ``html`` labelled with zero-based ``begin`` and ``end`` article offsets.

    At most ``sample_size`` distinct pages are sampled by hash. Tokens are counted on the executors.
    Rows with nulls are ignored, and smoothing keeps rare or absent token kinds close to the prior.
    """
    labelled = labelled.select("html", "begin", "end").dropna()
    page_hash = F.xxhash64("html")
    sample = (
        labelled.select(page_hash.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(sample_size)
    )
    max_hash = sample.agg(F.max("draw")).first()[0]
    counts = expand_rows(
        labelled.filter(page_hash <= F.lit(max_hash)).distinct(),
        ["html", "begin", "end"],
        _count_tokens,
        "kind string, inside bigint, total bigint",
    )
    fitted_shares = {
        kind: (inside + _PRIOR_TOKENS * _PRIOR_SHARES[kind]) / (total + _PRIOR_TOKENS)
        for kind, inside, total in counts.groupBy("kind")
        .sum("inside", "total")
        .collect()
    }
    return TokenWeights(_PRIOR_SHARES | fitted_shares)


def extract_main_text(
    pages: DataFrame, weights: TokenWeights = TokenWeights()
) -> DataFrame:
    """Add the ``text`` of the highest-scoring span in each full ``html``, expanded to whole blocks.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are trimmed and joined by a blank line. Null pages and pages without words produce an
    empty string. Ties go to the first span. Rows are processed independently, so duplicates are
    preserved. Other columns pass through, but an existing ``text`` column is overwritten.
    """
    scores = weights.scores()

    @F.arrow_udf("string")
    def extract_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_texts(batch):
                yield pa.array(
                    [_extract_page_text(page, scores) for page in chunk.to_pylist()],
                    pa.string(),
                )

    return pages.withColumn("text", extract_texts(or_empty("html")))


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray in one pass (Kadane's algorithm).

    The range is empty if no score is positive.
    """
    max_sum = 0.0
    bounds = (0, 0)
    running_sum = 0.0
    begin = 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, begin = 0.0, end
        elif running_sum > max_sum:
            max_sum, bounds = running_sum, (begin, end)
    return bounds


def _tokenize_with_counts(page: str) -> Iterator[tuple[int, str, str | None, int]]:
    """Yield each token's position, kind used for scoring, text, and word or tag count."""
    tokens = list(tokenize(page))
    article_offsets = [position for position, kind, _ in tokens if kind == "article"]
    first, last = (
        (article_offsets[0], article_offsets[-1])
        if len(article_offsets) > 1
        else (0, len(page))
    )
    for position, kind, text in tokens:
        if kind in (TEXT, LINK_TEXT):
            num_words = max(
                len(text.split()), len(text.strip()) // _CHARACTERS_PER_WORD
            )
            yield position, (
                kind if first <= position <= last else _STRAY_TEXT
            ), text, num_words
        else:
            yield position, kind if kind in _PRIOR_SHARES else _OTHER_TAG, text, 1


def _count_tokens(page: str, begin: int, end: int) -> list[tuple[str, int, int]]:
    article_counts = Counter()
    total_counts = Counter()
    for position, kind, _, count in _tokenize_with_counts(page):
        total_counts[kind] += count
        article_counts[kind] += count * (begin <= position < end)
    return [(kind, article_counts[kind], count) for kind, count in total_counts.items()]


def _extract_page_text(page: str, scores: Mapping[str, float]) -> str:
    texts, token_scores = [], []
    for _, kind, text, count in _tokenize_with_counts(page):
        texts.append(text)
        token_scores.append(scores[kind] * count)
    begin, end = find_max_subarray(token_scores)
    if begin == end:
        return ""
    while begin and texts[begin - 1] is not None:
        begin -= 1
    while end < len(texts) and texts[end] is not None:
        end += 1
    runs = itertools.groupby(texts[begin:end], lambda text: text is not None)
    blocks = (
        _WHITE_SPACE.sub(" ", "".join(run)).strip() for is_text, run in runs if is_text
    )
    return "\n\n".join(filter(None, blocks))
