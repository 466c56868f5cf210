import pytest
from pyspark.sql.functions import col, explode, lit

from landfall.llm.language import MAX_LANGUAGES, LanguageModel
from tests.llm.documents import EDGE_CASE_ROWS, create_documents_df
from tests.support import collect_rows


@pytest.fixture(scope="module")
def model(corpus):
    return LanguageModel.fit(corpus)


def predict_languages(model, docs):
    return dict(collect_rows(docs.select("text", model.identify("text"))))


def test_estimates_language_proportions_in_mixed_text(spark, corpus, model):
    def get_sample_text(lang, length):
        texts = collect_rows(
            corpus.where(col("lang") == lang).orderBy("doc_id").select("text")
        )
        return " ".join(text for (text,) in texts)[:length]

    monolingual = get_sample_text("fr", 1500)
    unsupported = "Это текст на другом языке, 这是另一种语言"
    mixed = " ".join(
        [
            get_sample_text("de", 5000),
            get_sample_text("es", 3000),
            get_sample_text("en", 2000),
        ]
    )
    predictions = predict_languages(
        model, create_documents_df(spark, enumerate([monolingual, mixed, unsupported]))
    )
    assert predictions[monolingual] == {
        "lang_pred": "fr",
        "score": 1.0,
        "proportions": [("fr", 1.0)],
    }
    assert predictions[mixed]["lang_pred"] == "de"
    expected_proportions = {"de": 0.5, "es": 0.3, "en": 0.2}
    assert dict(predictions[mixed]["proportions"]) == pytest.approx(
        expected_proportions, abs=0.06
    )
    assert (
        predictions[unsupported]["score"],
        predictions[unsupported]["proportions"],
    ) == (0.0, [("und", 1.0)])


def test_only_texts_without_letters_are_undetermined(model, odd_docs):
    predictions = predict_languages(model, odd_docs)
    for _, text in EDGE_CASE_ROWS:
        has_letter = any(map(str.isalpha, text or ""))
        assert (predictions[text]["lang_pred"] in model.languages) == has_letter
        assert 0 <= predictions[text]["score"] <= has_letter


def test_filter_keeps_requested_languages_and_preserves_columns(spark, corpus, model):
    docs = create_documents_df(
        spark, [(1, "the and of the that"), (2, "der die und"), (3, None), (4, "1")]
    )
    assert model.keep(docs, 0.5).columns == docs.columns
    assert collect_rows(model.keep(docs, 0.5, ["de"]).select("doc_id")) == [(2,)]
    assert model.keep(corpus, 0.5).count() == corpus.count()


def test_breaks_ties_alphabetically_and_ignores_null_labels(spark, odd_docs):
    labelled_df = odd_docs.withColumn("lang", explode(lit(["b", None, "und", "a"])))
    tied_model = LanguageModel.fit(labelled_df)
    assert tied_model.languages == ("a", "b")
    assert (
        predict_languages(tied_model, create_documents_df(spark, [(1, "word")]))[
            "word"
        ]["lang_pred"]
        == "a"
    )


def test_fit_rejects_too_many_languages(spark):
    docs = spark.range(MAX_LANGUAGES + 1).selectExpr(
        "'x' AS text", "string(id) AS lang"
    )
    with pytest.raises(ValueError, match="more than"):
        LanguageModel.fit(docs)


def test_empty_table(no_docs, odd_docs):
    untrained_model = LanguageModel.fit(no_docs.withColumn("lang", lit("en")))
    assert {
        prediction["lang_pred"]
        for prediction in predict_languages(untrained_model, odd_docs).values()
    } == {"und"}
    assert untrained_model.keep(odd_docs, 0.5).isEmpty() and not predict_languages(
        untrained_model, no_docs
    )
