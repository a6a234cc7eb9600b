"""Test language identification accuracy on held-out texts."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import to_sorted_dicts, to_sorted_rows
from tests.llm.corpus import collect_by_id, make_documents_df
from zonewatt.llm.language import train_language_model
from zonewatt.llm.queries import language_labels

# Synthetic languages for testing. Languages in the same family differ by only a few syllables.
SYLLABLES = {
    "da": "sk en er de og at ik hv øj æg",
    "nb": "sk en er de og at ik hv øy kj",
    "sv": "sk en er de ch at ik va öj äg",
    "es": "la de os ar qu ci ón ll ue ñ",
    "pt": "la de os ar qu çã ão lh ou nh",
    "ru": "ст но то на ен ов ни ра ы э",
    "unlisted": "ka mi zu to ra ne yo shi wa pu",
}


def generate_language_text(lang: str, seed: int, n_words: int = 30) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def test_distinguishes_related_languages_with_bounded_training_sample(spark):
    train_rows = [
        (generate_language_text(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(600 if lang == "da" else 25)
    ]
    train_rows += [
        (None, "da"),
        ("12 34", "digits"),
        ("no label", None),
        *[(generate_language_text("nb", 0), "nb")] * 500,
    ]
    model = train_language_model(make_labelled_df(spark, train_rows), sample_texts=60)
    assert model.family.options == ("germanic", "romance", "slavic", "unlisted")
    assert model.weights.shape[1] == 6 + 3 + 1
    eval_rows = [
        (generate_language_text(lang, -seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 30)
    ]
    eval_rows += [
        (generate_language_text("ru", 0).upper(), "ru"),
        (
            f"{generate_language_text('es', 0, 3000)} {generate_language_text('sv', 0, 90_000)}",
            "sv",
        ),
    ]
    predictions = to_sorted_dicts(model.predict(make_labelled_df(spark, eval_rows)))
    assert all(
        row["lang_pred"] == row["lang"] and 0.25 < row["score"] <= 1
        for row in predictions
    )
    assert {row["family"] for row in predictions if row["lang"] == "pt"} == {"romance"}


def test_handles_non_alphabetic_texts_duplicates_column_collisions_and_empty_input(
    spark,
):
    docs = make_documents_df(
        spark, [None, "", "12 !? 😀", "é", "é"], [1, 2, None, 4, 4]
    ).withColumn("score", F.lit("mine"))
    monolingual_model = train_language_model(make_labelled_df(spark, [("abc", "en")]))
    undetermined_rows = [(doc_id, "und", 0.0) for doc_id in (None, 1, 2)]
    assert (
        to_sorted_rows(monolingual_model.predict(docs), "doc_id", "lang_pred", "score")
        == undetermined_rows + [(4, "en", 1.0)] * 2
    )
    assert to_sorted_rows(monolingual_model.predict(docs.limit(0))) == []
    assert (
        to_sorted_rows(
            train_language_model(make_labelled_df(spark, [])).predict(docs), "lang_pred"
        )
        == [("und",)] * 5
    )


def test_query_labels_held_out_documents_accurately(spark, sample_dir):
    predictions = collect_by_id(language_labels(spark, sample_dir))
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    is_correct = [
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"]
        for doc in docs
        if predictions[doc["doc_id"]]["held_out"]
    ]
    assert (
        len(predictions) == len(docs)
        and sum(is_correct) >= 0.98 * len(is_correct) > 100
    )
