"""Loan scoring over applications made up for the tests."""

import numpy as np
import pytest

from tabforge.plans import loans

from .test_plans import write_table


@pytest.fixture(scope="module")
def applications(spark, tmp_path_factory):
    pick = np.random.default_rng(5)
    rows = []
    for i in range(300):
        share = float(pick.random())
        rows.append({"id": i, "person_age": 20 + i % 40, "person_income": int(pick.integers(10_000, 90_000)),
                     "person_emp_length": float(i % 9) if i % 5 else None, "loan_amnt": int(pick.integers(500, 20_000)),
                     "loan_int_rate": 8.0 + i % 6, "loan_percent_income": share, "cb_person_cred_hist_length": i % 12,
                     "person_home_ownership": "RENT" if i % 2 else "OWN", "loan_intent": "MEDICAL", "loan_grade": "ABC"[i % 3],
                     "cb_person_default_on_file": "NY"[i % 2], "loan_status": int(share > 0.6) if i % 6 else None})
    return write_table(spark, tmp_path_factory.mktemp("loans"), "loan_applications", rows)


def test_unlabelled_applications_are_scored_once(spark, applications):
    out = loans.credit_scoring(spark, applications)
    assert all("scored_applications" in f for f in out.inputFiles())
    assert sorted(r.id for r in out.where("loan_status between 0 and 1").collect()) == list(range(0, 300, 6))


def test_batch_scores_are_read_from_the_written_rows(spark, applications):
    out = loans.batch_score(spark, applications)
    assert all("loans/scored" in f for f in out.inputFiles())
    assert out.where("label = cast(probability >= 0.5 as int)").count() == 300
