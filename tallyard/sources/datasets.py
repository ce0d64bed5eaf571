"""Dataset definitions for the jobs: schemas and CSV export header mappings."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Dataset:
    """A named table. ``headers`` maps CSV headers to column names that differ by more than case."""

    name: str
    schema: StructType
    headers: Mapping[str, str] = field(default_factory=dict)

    def path(self, data_dir: str) -> str:
        """Return the table's Parquet path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def export_header(self) -> list[str]:
        """Return the default header row of the dataset's CSV exports."""
        header_by_column = {column: header for header, column in self.headers.items()}
        return [header_by_column.get(name, name) for name in self.schema.names]

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a directory of Parquet tables."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# The demographic groups in the state_shares table, in column order.
DEMOGRAPHIC_GROUPS = ("white", "black", "indian", "asian", "hawaiian", "other")

TRANSACTIONS = Dataset(
    "card_transactions",
    _schema(
        txn_id=LongType(),
        ts=TimestampNTZType(),
        cc_number=StringType(),
        amt=DoubleType(),
        category=StringType(),
        gender=StringType(),
        city=StringType(),
        state=StringType(),
        city_pop=IntegerType(),
        job=StringType(),
        dob=DateType(),
        is_fraud=BooleanType(),
    ),
    headers={"": "txn_id", "trans_date_trans_time": "ts", "cc_num": "cc_number"},
)

TRANSACTION_LINES = Dataset(
    "transaction_lines",
    _schema(line_id=LongType(), file_name=StringType(), line=StringType()),
)

CITIES = Dataset(
    "cities",
    _schema(
        city_id=LongType(),
        city=StringType(),
        state_id=StringType(),
        state_name=StringType(),
        lat=DoubleType(),
        lng=DoubleType(),
        population=IntegerType(),
    ),
    headers={"id": "city_id"},
)

STATE_SHARES = Dataset(
    "state_shares",
    _schema(state=StringType(), **dict.fromkeys(DEMOGRAPHIC_GROUPS, DoubleType())),
    headers={
        "WhiteTotalPerc": "white",
        "BlackTotalPerc": "black",
        "IndianTotalPerc": "indian",
        "AsianTotalPerc": "asian",
        "HawaiianTotalPerc": "hawaiian",
        "OtherTotalPerc": "other",
    },
)

ROADWORKS = Dataset(
    "roadworks",
    _schema(
        work_id=LongType(),
        start_time=TimestampNTZType(),
        end_time=TimestampNTZType(),
        start_lat=DoubleType(),
        start_lng=DoubleType(),
        end_lat=DoubleType(),
        end_lng=DoubleType(),
        distance_mi=DoubleType(),
        city=StringType(),
        state=StringType(),
        description=StringType(),
    ),
    headers={"Distance(mi)": "distance_mi"},
)

IDENTITIES = Dataset(
    "identities",
    _schema(identity_id=LongType(), cc_number=StringType(), national_id=StringType()),
    headers={"CCNumber": "cc_number", "NationalID": "national_id"},
)

PEOPLE = Dataset(
    "people",
    _schema(
        person_id=LongType(),
        name=StringType(),
        address=StringType(),
        birth_date=StringType(),
        phone=StringType(),
        city=StringType(),
    ),
)

PERSON_FILES = Dataset("person_files", _schema(person_id=LongType(), body=StringType()))

# Schema of the person records in the birth date CSV directories.
BIRTHS_BY_CITY = _schema(birth_date=StringType(), name=StringType(), city=StringType())
