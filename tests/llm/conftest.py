import pytest

from starmart.llm.ngram_classifier import fit_classifier
from tests.llm.corpus import generate_prose
from tests.support import make_df


@pytest.fixture(scope="session")
def classifier(spark):
    """Fit a classifier on three synthetic languages that use "taxi" about equally often."""
    rows = [
        (doc_id, f"{generate_prose(doc_id, 60, language)[:280]} taxi", language)
        for doc_id, language in enumerate(["de", "en", "fr"] * 30)
    ]
    rows += [(100, None, "en"), (101, "unlabelled", None), (None, "", "de")]
    return fit_classifier(
        make_df(spark, "doc_id bigint, text string, label string", rows)
    )
