"""Validation of the identity export."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.columns import empty_strings_to_null
from tallyard.plans.identities import with_validity_flags
from tallyard.sources.datasets import IDENTITIES
from tallyard.sources.files import literal_table, read_export, write_outputs
from tallyard.workspace import new_scratch_path

# Synthetic national IDs and published test card numbers, with the expected result for both.
KNOWN_NUMBERS = (
    ("44051401359", "4111111111111111", True),
    ("02270803624", "378282246310005", True),
    ("11111111111", "4111111111111112", False),
    ("4405140135", "41111111111", False),
    ("44051401359\n", "4111 1111 1111 1111", False),
    (None, None, False),
)


def self_test_validators(spark: SparkSession) -> None:
    """Test both validators on ``KNOWN_NUMBERS`` and fail fast rather than mislabel an export."""
    test_cases = literal_table(
        spark, KNOWN_NUMBERS, "national_id string, cc_number string, good boolean"
    )
    failures = (
        with_validity_flags(test_cases)
        .filter("valid_pesel != good OR valid_cc != good")
        .collect()
    )
    if failures:
        raise RuntimeError(f"the identifier checks mislabel known numbers: {failures}")


def validate_identities(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Validate every record's national ID and card number, and write the ``flagged`` records."""
    self_test_validators(spark)
    identities = empty_strings_to_null(
        read_export(spark, source, IDENTITIES, single_pass=True)
    )
    return write_outputs(output, {"flagged": with_validity_flags(identities)})


def identity_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``validate_identities`` on the identities table and return the flagged records."""
    output = new_scratch_path(spark, "identity-validation")
    return validate_identities(spark, IDENTITIES.path(data_dir), output)["flagged"]
