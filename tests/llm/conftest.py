import pytest


@pytest.fixture(scope="session")
def corpus_dir(billing_dir) -> str:
    """Return the sample corpus directory, which is shared with the billing tables."""
    return billing_dir


@pytest.fixture
def built_in_functions_only(monkeypatch):
    """Fail the test if it creates a Python UDF or a Python RDD transformation."""

    def fail_on_call(*_, **__):
        raise AssertionError("this operator must not run Python in tasks")

    monkeypatch.setattr("pyspark.sql.udf.UserDefinedFunction.__init__", fail_on_call)
    monkeypatch.setattr("pyspark.core.rdd.PipelinedRDD.__init__", fail_on_call)
