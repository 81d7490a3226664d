"""Language identification by logistic regression on TF-IDF weighted character n-grams.

Document frequencies are computed in Spark over all labelled texts. The weights are fitted on a
bounded sample, part of which is held out for probability calibration. Prediction uses the full
text and no other columns.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.llm.corpus import doc_id, unwrap_rows, sanitized_text, wrap_rows
from storemart.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from storemart.llm.workers import count_hash_buckets, apply_text_udf

UNDETERMINED = "und"
MAX_SAMPLE_ROWS = 4000
MAX_LANGUAGES = 256
MIN_SCORE = 0.65

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_MODULUS = 5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size is bounded by the bucket count times `MAX_LANGUAGES`.

    Only hash buckets with a nonzero weight have their own row in `weights`; `row_of` maps all
    others to a shared row of zeros.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    row_of: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties by code point order."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        buckets, counts = ngram_counts(text)
        probabilities = softmax(
            self.logits(buckets, _tf_idf(buckets, counts, self.idf))
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())

    def logits(self, buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each language's temperature-scaled logit for a sparse feature vector."""
        scores = values @ self.weights.take(self.row_of[buckets], axis=0)
        return scores.astype(np.float64) / self.temperature


def fit_language_model(
    docs: DataFrame,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
    optimizer: Ftrl | None = None,
) -> LanguageModel:
    """Fit a classifier on `text` and `lang`, ignoring rows with a null language or no letters.

    Weights are fitted on at most `max_sample_rows` rows, sampled by a hash of id and text. The
    sample is balanced across languages, so rare ones are learned as well as common ones, and is
    deduplicated by text. With no usable rows, the model always predicts `UNDETERMINED`.
    """
    labelled = docs.select(doc_id(), sanitized_text(), F.col("lang").cast("string"))
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    language_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = tuple(sorted(language_counts))
    doc_freqs = count_hash_buckets(
        labelled, lambda text: ngram_counts(text)[0], 2**_BUCKET_BITS
    )
    idf = (1 + np.log((1 + sum(language_counts.values())) / (1 + doc_freqs))).astype(
        np.float32
    )

    training, calibration = [], []
    for label, samples in enumerate(
        _sample_ngram_counts(labelled, language_counts, max_sample_rows)
    ):
        for i, (buckets, counts) in enumerate(samples, 1):
            split = training if i % _CALIBRATION_MODULUS else calibration
            split.append(Example(buckets, _tf_idf(buckets, counts, idf), label))

    weights = (optimizer or Ftrl()).fit(training, len(idf), len(languages))
    is_nonzero = weights.any(axis=1)
    compact_weights = np.vstack([np.zeros_like(weights[:1]), weights[is_nonzero]])
    model = LanguageModel(
        languages,
        idf,
        (is_nonzero.cumsum() * is_nonzero).astype(np.int32),
        compact_weights,
    )
    logits = np.array(
        [model.logits(buckets, values) for buckets, values, _ in calibration]
    )
    return replace(
        model,
        temperature=fit_temperature(logits, [example.label for example in calibration]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score`, replacing any columns with those names.

    Text that is null, empty or has no letters is undetermined, with score 0. Rows are scored
    independently without a shuffle, so duplicates get the same result. Empty input yields no rows.
    """
    prediction = apply_text_udf(
        docs.sparkSession, model.predict, "struct<lang_pred: string, score: double>"
    )
    scored = wrap_rows(docs, verdict=prediction).select("row", "verdict.*")
    return unwrap_rows(scored, "lang_pred", "score")


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the unchanged rows of `docs` whose language is identified with score >= `min_score`."""
    scored = identify_languages(wrap_rows(docs, text=F.col("text")), model)
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return unwrap_rows(scored.filter(is_identified))


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of a text's lowercased character n-grams and the count of each.

    ASCII digits and symbols count as spaces: a phone number says nothing about the language.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_ascii_nonletter = (code_points < ord("a")) | (
        (code_points > ord("z")) & (code_points < 0x80)
    )
    code_points = np.where(is_ascii_nonletter, ord(" "), code_points)
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ code_points[length:]) * _HASH_MULTIPLIER)
    buckets, counts = np.unique(
        np.concatenate(hashes) >> (32 - _BUCKET_BITS), return_counts=True
    )
    return buckets.astype(np.int32), counts.astype(np.int32)


def _tf_idf(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return values / np.sqrt(values @ values)


def _sample_ngram_counts(
    labelled: DataFrame, language_counts: dict[str, int], max_rows: int
) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """Return the `ngram_counts` of distinct sampled texts, per language in code point order."""
    if not language_counts:
        return []
    fractions = [
        max_rows / len(language_counts) / count for count in language_counts.values()
    ]
    fraction = F.map_from_arrays(F.lit(list(language_counts)), F.lit(fractions))[
        F.col("lang")
    ]
    sample_key = (F.xxhash64("doc_id", "text") / 2.0**64 + 0.5) / fraction
    counts = apply_text_udf(
        labelled.sparkSession,
        ngram_counts,
        "struct<buckets: array<int>, counts: array<int>>",
    )
    sampled = labelled.withColumn("draw", sample_key).filter("draw <= 1")
    sampled = sampled.select("draw", "lang", F.xxhash64("text"), counts)
    sample_table = sampled.orderBy("draw", "lang").limit(max_rows).toArrow()
    features_by_language: dict[str, dict] = {
        language: {} for language in sorted(language_counts)
    }
    for lang, text_hash, ngrams in zip(*sample_table.columns[1:], strict=True):
        features = tuple(
            ngrams[name].values.to_numpy() for name in ("buckets", "counts")
        )
        features_by_language[lang.as_py()][text_hash.as_py()] = features
    return [
        list(features_by_hash.values())
        for features_by_hash in features_by_language.values()
    ]
