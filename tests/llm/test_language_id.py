import pytest

from rowsteward.llm.language_id import fit_language_identifier, identify_language
from rowsteward.llm.queries import language_predictions
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    append_invalid_utf8,
    add_conflicting_columns,
)
from tests.support import create_dataframe, index_by_key, read_records

# Synthetic languages. Those in the same family share most syllables; "xx" has no family.
NORTH = ("sk", "en", "ter", "ung", "bra")
SOUTH = ("la", "mo", "que", "ri", "do")
SYLLABLES = {
    "da": (*NORTH, "æg", "øj"),
    "sv": (*NORTH, "äck", "öj"),
    "nl": (*NORTH, "ijk", "oo"),
    "es": (*SOUTH, "ción", "ña"),
    "pt": (*SOUTH, "ção", "nha"),
    "xx": ("да", "не", "ко", "ри"),
}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def generate_examples(seeds, n_words):
    return [
        (generate_text(seed, n_words, syllables), lang)
        for seed in seeds
        for lang, syllables in SYLLABLES.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_examples(range(30), 40),
        ("unlabelled", None),
        (None, "fi"),
        ("123", "et"),
    ]
    return fit_language_identifier(
        create_dataframe(
            spark, LABELLED_SCHEMA, [(n, *row) for n, row in enumerate(rows)]
        )
    )


def test_model_has_family_classifier_and_one_vs_one_language_classifiers(model):
    assert list(model.families.classes) == ["germanic", "romance", "xx"]
    pair_counts = {
        family: classifier.weights.shape[1]
        for family, classifier in model.languages.items()
    }
    assert pair_counts == {"germanic": 3, "romance": 1, "xx": 0}


def test_predicts_language_of_held_out_texts(spark, model):
    mostly_portuguese = f"{generate_text(0, 500, SYLLABLES['nl'])} {generate_text(0, 50_000, SYLLABLES['pt'])}"
    texts, languages = zip(
        *generate_examples(range(100, 120), 15), (mostly_portuguese, "pt")
    )
    predicted = index_by_key(
        identify_language(make_documents(spark, texts), model), "doc_id", "lang_pred"
    )
    assert predicted == dict(enumerate(languages))


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 € 😀", "word"]
    docs = add_conflicting_columns(
        make_documents(spark, texts), "score", "lang_pred", "lang"
    )
    predicted = index_by_key(
        identify_language(docs, model), "doc_id", "lang_pred", "score"
    )
    for doc_id, (language, score) in predicted.items():
        if any(map(str.isalpha, texts[doc_id] or "")):
            assert language in SYLLABLES and 0 < score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_invalid_utf8_bytes_are_not_treated_as_letters(spark, model):
    docs = append_invalid_utf8(
        make_documents(spark, ["", generate_text(0, 20, SYLLABLES["es"])])
    )
    assert index_by_key(identify_language(docs, model), "doc_id", "lang_pred") == {
        0: "und",
        1: "es",
    }


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_identifier(create_dataframe(spark, LABELLED_SCHEMA, []))
    assert identify_language(make_documents(spark, ["word"]), model).collect() == [
        (0, "word", "und", 0)
    ]
    assert identify_language(make_documents(spark, []), model).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_records(sample_dir, "documents")
    }
    predicted = index_by_key(
        language_predictions(spark, sample_dir).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert sum(
        labels[doc_id] == lang for doc_id, lang in predicted.items()
    ) >= 0.98 * len(predicted)
