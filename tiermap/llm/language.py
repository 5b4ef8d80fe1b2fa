"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use one-vs-one voting among linear SVMs over hashed character n-grams. A classifier for two related
languages can focus on the features that separate them, and the number of classifiers grows quadratically with family
size rather than with the total number of languages. Each classifier is trained in its own task on a bounded sample.
Prediction uses the full text of each document and requires no shuffle.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.llm.characters import SPACE, fold, build_normalization_table, hash_ngrams
from tiermap.llm.frames import text_or_empty, expand_struct
from tiermap.llm.label_model import logistic
from tiermap.llm.svm import SparseVector, fit_linear_svm
from tiermap.llm.workers import apply_in_workers
from tiermap.operators.ranking import top_per_key
from tiermap.sources.scratch import materialize_scratch_table

UNDETERMINED = "und"

# Groups of related languages, by ISO 639-1 code. Any other label is treated as its own family.
FAMILIES = {
    "Germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "Romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "Slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "Baltic": ["lt", "lv"],
    "Finnic": ["et", "fi"],
    "Turkic": ["az", "kk", "tr", "uz"],
    "Indo-Aryan": ["bn", "hi", "mr", "ne", "ur"],
    "Malayic": ["id", "ms"],
}

# At four bytes per feature weight, this limits the broadcast weights to 256 MiB.
MAX_CLASSIFIERS = 1024

_FEATURE_BITS = 16
_NGRAM_SIZES = (1, 2, 3, 4)
_SNIPPET_WORDS = (2, 4, 10)

# The n-grams of a long text are counted in blocks of this many characters.
_BLOCK_CHARS = 1 << 18

# Sampling histogram bins per factor of e. Each additional bin grows the sample by about 3%.
_BINS_PER_LOG_UNIT = 32

# Scales a margin to log-odds so that a text on the SVM margin gets 95% confidence.
_MARGIN_SLOPE = 3.0

_PREDICTION = pa.struct(
    [("lang_pred", pa.string()), ("family", pa.string()), ("score", pa.float64())]
)

# (family, first class, second class), with the classes sorted by name. The family is None when comparing two families.
ClassPair = tuple[str | None, str, str]


def _vectorize(codes: np.ndarray) -> SparseVector:
    """Convert normalized text to an L2-normalized vector of log-scaled n-gram counts."""
    padding = np.array([SPACE], np.uint32)
    padded = np.concatenate([padding, codes, padding])
    counts = np.zeros(1 << _FEATURE_BITS, np.int32)
    for start, size in product(range(0, len(padded), _BLOCK_CHARS), _NGRAM_SIZES):
        hashes = hash_ngrams(padded[start : start + _BLOCK_CHARS + size - 1], size)
        np.add.at(counts, hashes >> (32 - _FEATURE_BITS), np.int32(1))
    indices = np.flatnonzero(counts > 0)
    values = 1 + np.log(counts[indices], dtype=np.float32)
    return indices, values / np.sqrt(values @ values)


def _augment_with_snippets(
    codes: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the normalized text and a few random snippets of it, so that classifiers learn to handle short texts."""
    yield codes
    boundaries = np.concatenate([[-1], np.flatnonzero(codes == SPACE), [len(codes)]])
    for n_words in _SNIPPET_WORDS:
        if n_words < len(boundaries) - 1:
            start = rng.integers(len(boundaries) - n_words)
            yield codes[boundaries[start] + 1 : boundaries[start + n_words]]


def _fit_pairwise_classifier(sample: pa.Table) -> pa.Table:
    """Fit a linear SVM on the training sample for one class pair."""
    sample = sample.sort_by("draw")
    table = build_normalization_table(keep_digits=False)
    rng = np.random.default_rng(0)
    examples, labels = [], []
    for text, is_first in zip(
        sample["text"].to_pylist(), sample["is_first"].to_pylist()
    ):
        for snippet in _augment_with_snippets(fold(text, table)[0], rng):
            examples.append(_vectorize(snippet))
            labels.append(is_first)
    weights = fit_linear_svm(examples, labels, 1 << _FEATURE_BITS)
    return pa.table({"contest": sample["contest"][:1], "weights": [weights.tobytes()]})


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages per family and SVM weights per class pair. A positive margin favors the pair's first class."""

    members: Mapping[str, Sequence[str]]
    machines: Mapping[ClassPair, np.ndarray]
    table: np.ndarray

    def _elect(
        self, family: str | None, classes: Sequence[str], vector: SparseVector
    ) -> tuple[str, float]:
        """Return the class with the most pairwise votes and its lowest confidence. Ties go to the best minimum margin."""
        indices, values = vector
        votes = Counter()
        min_margins = dict.fromkeys(classes, np.inf)
        for first, second in combinations(classes, 2):
            margin = float(self.machines[family, first, second].take(indices) @ values)
            votes[first if margin >= 0 else second] += 1
            min_margins[first], min_margins[second] = min(
                min_margins[first], margin
            ), min(min_margins[second], -margin)
        best_class = max(
            classes, key=lambda class_name: (votes[class_name], min_margins[class_name])
        )
        return best_class, float(logistic(_MARGIN_SLOPE * min_margins[best_class]))

    def predict(self, text: str) -> tuple[str, str | None, float]:
        """Return the predicted language, its family, and the combined confidence of both stages."""
        codes = fold(text, self.table)[0]
        if not len(codes) or not self.members:
            return UNDETERMINED, None, 0.0
        vector = _vectorize(codes)
        family, family_confidence = self._elect(None, sorted(self.members), vector)
        language, language_confidence = self._elect(
            family, self.members[family], vector
        )
        return language, family, round(family_confidence * language_confidence, 6)


def _sample_per_language(
    labelled: DataFrame, texts_per_language: int, text: str, label: str
) -> tuple[list[str], DataFrame]:
    """Return the labels and, per label, the distinct texts with the lowest hash (`draw`), numbered by `rank`.

    A log-scale histogram of the hashes provides a cutoff per label, so few texts outside the sample are shuffled.
    """
    valid_df = labelled.filter(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
    sample_hash = F.shiftrightunsigned(F.xxhash64(text, label), 1)
    hashed = valid_df.select(
        label, sample_hash, F.floor(_BINS_PER_LOG_UNIT * F.log1p(sample_hash)), text
    ).toDF("label", "draw", "bin", "text")

    histogram = hashed.groupBy("label", "bin").agg(
        F.count_distinct("draw").alias("texts")
    )
    preceding_count = F.expr(
        "sum(texts) OVER (PARTITION BY label ORDER BY bin) - texts"
    )
    selected_bins = histogram.withColumn("before", preceding_count).filter(
        F.col("before") < texts_per_language
    )
    cutoff_bins = dict(
        selected_bins.groupBy("label").max("bin").take(MAX_CLASSIFIERS + 1)
    )
    if len(cutoff_bins) > MAX_CLASSIFIERS:
        raise ValueError(f"There are more than {MAX_CLASSIFIERS} languages")

    cutoff_map = F.map_from_arrays(
        F.lit(list(cutoff_bins)).cast("array<string>"),
        F.lit(list(cutoff_bins.values())),
    )
    candidates = (
        hashed.filter(F.col("bin") <= cutoff_map[F.col("label")])
        .distinct()
        .repartitionByRange("label")
    )
    return sorted(cutoff_bins), top_per_key(
        candidates, ["label"], ["draw"], texts_per_language, "rank"
    )


def fit_language_model(
    labelled: DataFrame,
    texts_per_side: int = 800,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train a language identification model using only the text and label columns.

    Each classifier is trained on at most `texts_per_side` full texts per class (language or family), sampled by
    content hash. Duplicate texts count once. Rows with a null label or no letters are skipped; if no rows remain, the
    model has no languages.
    """
    languages, sample = _sample_per_language(labelled, texts_per_side, text, label)
    family_by_language = {
        language: family for family, related in families.items() for language in related
    }
    members = defaultdict(list)
    for language in languages:
        members[family_by_language.get(language, language)].append(language)

    class_pairs = [(None, *pair) for pair in combinations(sorted(members), 2)]
    class_pairs += [
        (family, *pair)
        for family, related in members.items()
        for pair in combinations(related, 2)
    ]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"These languages need {len(class_pairs)} machines, over {MAX_CLASSIFIERS}; group them in families"
        )

    classifiers = {}
    if class_pairs:
        assignments = [
            {"label": language, "contest": pair_id, "is_first": class_name == first}
            for pair_id, (family, first, second) in enumerate(class_pairs)
            for class_name in (first, second)
            for language in (members[class_name] if family is None else [class_name])
        ]
        ranked = materialize_scratch_table(sample, "language-sample")
        candidates = ranked.join(
            F.broadcast(
                labelled.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
            ),
            "label",
        )
        # Selecting by per-language rank balances a family's training sample across its languages.
        by_pair = candidates.repartitionByRange(len(class_pairs), "contest")
        training_df = top_per_key(
            by_pair, ["contest", "is_first"], ["rank", "label"], texts_per_side, "seat"
        )
        trained = training_df.groupBy("contest").applyInArrow(
            _fit_pairwise_classifier, "contest bigint, weights binary"
        )
        for pair_id, weights in trained.collect():
            classifiers[class_pairs[pair_id]] = np.frombuffer(weights, np.float32)
    return LanguageModel(
        dict(members), classifiers, build_normalization_table(keep_digits=False)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `family` and `score` (0 to 1) columns, predicted solely from each document's full text.

    Ties are broken alphabetically. Text that is null or has no letters is labelled `und`, with a null family and a
    score of 0. The same applies to every row if the model has no languages.
    """

    def predict_batch(texts: pa.Array) -> list[tuple]:
        return [model.predict(value) for value in texts.to_pylist()]

    return expand_struct(
        docs,
        apply_in_workers(
            docs.sparkSession, predict_batch, text_or_empty(text), _PREDICTION
        ),
    )
