"""Classify paragraphs by license family using sparse logistic regression and template matching.

A paragraph's features are its distinct unigrams and bigrams, with all numbers normalized to 0. The
model is a small table of in-vocabulary n-grams, so scoring is a join and a sum, and no text is
shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.llm.columns import (
    select_before_explode,
    nested_literal,
    create_literal_table,
    fields,
    bind_once,
    text_or_empty,
    deterministic_uniform,
    with_derived_columns,
)
from termtide.llm.license_texts import HARD_NEGATIVES, TEMPLATES
from termtide.workspace import materialize

UNKNOWN = "unknown"

# The model is broadcast, so its vocabulary size is capped.
MAX_NGRAMS = 200_000

# A newline after a word or comma is a line wrap; any other newline ends a paragraph.
_PARAGRAPH_BREAK_PATTERN = r"\n(?<![\p{L}\p{N},]\r?\n)\s*"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# N-grams made only of these words carry no signal and would make every paragraph a candidate.
_STOP_WORDS = (
    "0 a an and any are as at be by for in is it of on or that the this to was with"
)

_NUM_VARIANTS = 48
_MAX_STEPS = 500
_TEMPERATURES = [2 ** (step / 4) for step in range(-8, 9)]


@dataclass(frozen=True)
class LicenseModel:
    """A fitted license classifier. Class 0 is :data:`UNKNOWN`.

    ``weights`` holds one weight per class for each n-gram in ``grams``. ``templates`` holds each
    class's templates as lists of bigrams, with a ``feature`` index and a weight (``share``) each.
    """

    classes: Sequence[str]
    grams: Sequence[str]
    weights: Sequence[Sequence[float]]
    intercepts: Sequence[float]
    templates: Sequence[Sequence[Sequence[dict]]]
    temperature: float = 1.0
    threshold: float = 0.5


def fit_license_model(
    spark: SparkSession,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    false_positive_rate: float = 0.01,
) -> LicenseModel:
    """Fit the classifier on word-masked variants of the texts, holding out 25% for calibration.

    The holdout set determines the softmax temperature, then the threshold below which a prediction
    is unknown. The threshold is at least 0.5 and admits at most ``false_positive_rate`` of the hard
    negatives. The augmented dataset has 48 rows per input text, regardless of corpus size.
    """
    classes = [UNKNOWN, *templates]
    examples = [
        (label, text)
        for label, texts in enumerate(templates.values(), 1)
        for text in texts
    ]
    examples += [(0, text) for text in (*hard_negatives, "")]
    rows = [
        {"number": i, "label": label, "text": text}
        for i, (label, text) in enumerate(examples)
    ]
    examples_df = create_literal_table(
        spark, rows, "number int, label int, text string"
    )
    examples_df = examples_df.select(
        "number", "label", _tokenize(F.col("text")).alias("tokens")
    )

    example_ngrams = examples_df.select(
        "label", _filter_informative_ngrams(_extract_ngrams(F.col("tokens")))
    ).collect()
    labels_by_ngram = defaultdict(set)
    for label, ngrams in example_ngrams:
        for ngram in ngrams:
            labels_by_ngram[ngram].add(label)
    if len(labels_by_ngram) > MAX_NGRAMS:
        raise ValueError(
            f"the texts have {len(labels_by_ngram)} n-grams; at most {MAX_NGRAMS} are allowed"
        )

    variants_df = materialize(_variants(examples_df))
    is_holdout = F.col("variant") % 4 == 3
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(labels_by_ngram), "grams", "features"
    )
    lr_model = LogisticRegression(
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        tol=1e-4,
        maxIter=_MAX_STEPS,
    ).fit(vectorizer.transform(variants_df.filter(~is_holdout)))
    if lr_model.summary.totalIterations >= _MAX_STEPS:
        raise RuntimeError(f"the regression did not converge in {_MAX_STEPS} steps")

    model = LicenseModel(
        classes=classes,
        grams=list(labels_by_ngram),
        weights=lr_model.coefficientMatrix.toArray().T.tolist(),
        intercepts=lr_model.interceptVector.toArray().tolist(),
        templates=_build_weighted_templates(
            example_ngrams, labels_by_ngram, len(classes)
        ),
    )
    return _calibrate_model(model, variants_df.filter(is_holdout), false_positive_rate)


def classify_paragraphs(
    docs_df: DataFrame,
    model: LicenseModel,
    min_similarity: float = 0.6,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per paragraph with a predicted license family, omitting unknown paragraphs.

    The output has the document id, ``paragraph`` (0-based), ``family``, calibrated ``probability``,
    ``similarity`` (the largest fraction of any of the family's templates found in the paragraph)
    and ``confirmed`` (whether it reaches ``min_similarity``). Similarity uses bigrams weighted by
    inverse class frequency. Ties between families go to the first one. Null and empty texts produce
    no rows, duplicate rows count once, and ids may be null.
    """
    paragraphs_df = select_before_explode(
        docs_df,
        id=F.col(doc_id),
        content=F.xxhash64(text),
        paragraphs=F.split(text_or_empty(text), _PARAGRAPH_BREAK_PATTERN),
    ).select("id", "content", F.posexplode("paragraphs").alias("paragraph", "text"))
    ngrams_df = paragraphs_df.withColumn(
        "grams", _extract_ngrams(_tokenize(F.col("text")))
    ).drop("text")
    predictions_df = _predict_family(_compute_logits(ngrams_df, model), model).filter(
        F.col("chance") > model.threshold
    )

    def compute_containment(template: Column) -> Column:
        matches = F.filter(
            template, lambda bigram: F.array_contains("features", bigram["feature"])
        )
        return F.round(
            F.aggregate(matches, F.lit(0.0), lambda acc, bigram: acc + bigram["share"]),
            9,
        )

    templates = nested_literal(
        model.templates, "array<array<array<struct<feature int, share double>>>>"
    )
    similarities = F.transform(templates[F.col("family")], compute_containment)
    return predictions_df.withColumn("similarity", F.array_max(similarities)).select(
        F.col("id").alias(doc_id),
        "paragraph",
        F.lit(list(model.classes))[F.col("family")].alias("family"),
        F.col("chance").alias("probability"),
        "similarity",
        (F.col("similarity") >= min_similarity).alias("confirmed"),
    )


def scan_licenses(
    docs_df: DataFrame,
    model: LicenseModel,
    min_similarity: float = 0.6,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Aggregate :func:`classify_paragraphs` results to one row per document id, including null.

    ``license`` is the most probable confirmed family, with its ``probability`` and ``similarity``,
    or :data:`UNKNOWN` with null scores. ``families`` lists all confirmed families sorted by name,
    and ``n_unconfirmed`` counts the paragraphs whose prediction was not confirmed by a template.
    """
    predictions_df = classify_paragraphs(
        docs_df, model, min_similarity, doc_id=doc_id, text=text
    )
    confirmed_match = F.when(
        F.col("confirmed"), F.struct("probability", "similarity", "family")
    )
    best_match = F.max(confirmed_match)
    return (
        predictions_df.unionByName(docs_df.select(doc_id), allowMissingColumns=True)
        .groupBy(doc_id)
        .agg(
            F.coalesce(best_match["family"], F.lit(UNKNOWN)).alias("license"),
            best_match["probability"].alias("probability"),
            best_match["similarity"].alias("similarity"),
            F.sort_array(F.collect_set(confirmed_match["family"])).alias("families"),
            F.count_if(~F.col("confirmed")).alias("n_unconfirmed"),
        )
    )


def _build_weighted_templates(
    example_ngrams: list, labels_by_ngram: Mapping[str, set[int]], num_classes: int
) -> list[list]:
    feature_ids = {ngram: i for i, ngram in enumerate(labels_by_ngram)}
    templates = [[] for _ in range(num_classes)]
    for label, ngrams in example_ngrams:
        weights = {
            feature_ids[ngram]: 1 / len(labels_by_ngram[ngram])
            for ngram in ngrams
            if " " in ngram
        }
        total = sum(weights.values())
        if label:
            templates[label].append(
                [{"feature": i, "share": w / total} for i, w in weights.items()]
            )
    return templates


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(
        F.regexp_replace(normalized, "[0-9]+", "0"), F.lit(_TOKEN_PATTERN), 0
    )


def _extract_ngrams(tokens: Column) -> Column:
    def append_bigrams(words: Column) -> Column:
        # The last word has no successor, so it is repeated as a unigram.
        bigrams = F.transform(
            words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1))
        )
        return F.concat(words, bigrams)

    return bind_once(tokens, append_bigrams)


def _filter_informative_ngrams(ngrams: Column) -> Column:
    def is_informative(ngram: Column) -> Column:
        return F.exists(
            F.split(ngram, " "), lambda word: ~word.isin(_STOP_WORDS.split())
        )

    return F.filter(F.array_distinct(ngrams), is_informative)


def _variants(examples_df: DataFrame) -> DataFrame:
    """Generate augmented variants of each text, masking words at a rate of 0%, 10% or 20%."""
    variants_df = examples_df.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(_NUM_VARIANTS - 1)))
    )
    mask_rate = F.col("variant") % 3 / 10

    def mask_word(word: Column, pos: Column) -> Column:
        return F.when(
            deterministic_uniform(F.col("number"), F.col("variant"), pos) >= mask_rate,
            word,
        ).otherwise("?")

    ngrams = F.array_distinct(_extract_ngrams(F.transform("tokens", mask_word)))
    return variants_df.select("number", "variant", "label", ngrams.alias("grams"))


def _compute_logits(df: DataFrame, model: LicenseModel) -> DataFrame:
    """Replace ``grams`` with their vocabulary indices (``features``) and per-class ``logits``.

    The other columns must form a unique key. Rows with no in-vocabulary n-grams are dropped.
    """
    key_cols = [name for name in df.columns if name != "grams"]
    vocab_rows = [{"feature": i, "gram": ngram} for i, ngram in enumerate(model.grams)]
    vocab_df = create_literal_table(
        df.sparkSession, vocab_rows, "feature int, gram string"
    )
    exploded_df = df.select(*key_cols, F.explode("grams").alias("gram"))
    matched_df = exploded_df.join(F.broadcast(vocab_df), "gram")
    features_df = matched_df.groupBy(*key_cols).agg(
        F.sort_array(F.collect_set("feature")).alias("features")
    )

    weights = nested_literal(model.weights, "array<array<double>>")
    logits = F.aggregate(
        "features",
        nested_literal(model.intercepts, "array<double>"),
        lambda acc, feature: F.zip_with(
            acc, weights[feature], lambda logit, weight: logit + weight
        ),
    )
    return features_df.withColumn("logits", logits)


def _softmax(logits: Column, label: Column, temperature: Column | float) -> Column:
    def add_exp_term(acc: Column, logit: Column) -> Column:
        return acc + F.exp((logit - logits[label]) / temperature)

    return 1 / F.aggregate(logits, F.lit(0.0), add_exp_term)


def _predict_family(scored_df: DataFrame, model: LicenseModel) -> DataFrame:
    """Add the top class other than unknown (``family``) and its probability (``chance``)."""

    def predict(logits: Column) -> Column:
        family_logits = F.slice(logits, 2, len(model.classes))
        best_label = F.array_position(family_logits, F.array_max(family_logits)).cast(
            "int"
        )
        return bind_once(
            best_label,
            lambda label: F.struct(
                label.alias("family"),
                _softmax(logits, label, model.temperature).alias("chance"),
            ),
        )

    return with_derived_columns(
        scored_df, bind_once(F.col("logits"), predict), fields("family", "chance")
    )


def _calibrate_model(
    model: LicenseModel, holdout_df: DataFrame, false_positive_rate: float
) -> LicenseModel:
    scored_df = materialize(_compute_logits(holdout_df, model))
    likelihood = _softmax(F.col("logits"), F.col("label"), F.col("temperature"))
    losses_df = (
        scored_df.withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
        .groupBy("temperature")
        .agg(F.sum(-F.log(likelihood)).alias("loss"))
    )
    model = replace(
        model, temperature=losses_df.orderBy("loss", "temperature").first().temperature
    )
    negatives_df = _predict_family(scored_df.filter("label = 0"), model)
    calibrated_threshold = negatives_df.agg(
        F.percentile("chance", 1 - false_positive_rate)
    ).first()[0]
    return replace(model, threshold=max(model.threshold, calibrated_threshold or 0))
