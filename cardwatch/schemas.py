"""Schema definitions for the source and warehouse tables.

Identifiers are strings to preserve leading zeros. Timestamps have no time zone, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition with a name and a schema.

    Attributes:
        key: The columns that uniquely identify a row, if any.
        dated_by: The time column used to skip old files when reading an append-only table.
        partitioned_by: The column used to partition the table's files in an inbox.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    dated_by: str | None = field(default=None, kw_only=True)
    partitioned_by: str | None = field(default=None, kw_only=True)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def types(self, *columns: str) -> dict[str, DataType]:
        """Return the data types of the given columns, or of all columns by default."""
        return {name: self.schema[name].dataType for name in columns or self.columns}

    def only(self, *columns: str) -> Table:
        """Return a table definition with the same name and only the given columns."""
        return Table(self.name, schema_of(**self.types(*columns)))


@dataclass(frozen=True, eq=False)
class Entity(Table):
    """A current-state table derived from a wide feed, with a key, attributes and audit columns."""

    fed_from: Mapping[str, str] = field(default_factory=dict)
    event_time: str = "date"

    @classmethod
    def of(
        cls, name: str, feed: Table, /, event_time: str = "date", **column_mapping: str
    ) -> Entity:
        """Define an entity from ``table column=feed column`` pairs; the first pair is the key."""
        types = {
            column: feed.schema[source].dataType
            for column, source in column_mapping.items()
        }
        schema = schema_of(
            **types, create_dt=TIMESTAMP, update_dt=TIMESTAMP, deleted_flg=INT
        )
        return cls(
            name, schema, (next(iter(column_mapping)),), column_mapping, event_time
        )

    @property
    def id_column(self) -> str:
        return self.key[0]

    @property
    def attributes(self) -> list[str]:
        return list(self.fed_from)[1:]


TRANSACTION_SHEET = Table(
    "transactions",
    schema_of(
        trans_id=TEXT,
        date=TIMESTAMP,
        card=TEXT,
        account=TEXT,
        account_valid_to=DATE,
        client=TEXT,
        last_name=TEXT,
        first_name=TEXT,
        patronymic=TEXT,
        date_of_birth=DATE,
        passport=TEXT,
        passport_valid_to=DATE,
        phone=TEXT,
        oper_type=TEXT,
        amount=MONEY,
        oper_result=TEXT,
        terminal=TEXT,
        terminal_type=TEXT,
        city=TEXT,
        address=TEXT,
    ),
)
BLACKLIST_SHEET = Table("blacklist", schema_of(passport=TEXT, start_dt=TIMESTAMP))

# A feed is the union of multiple sheets. An extract is the set of rows with the same extract_date.
CARD_FEED = Table(
    "card_feed", schema_of(extract_date=DATE, **TRANSACTION_SHEET.types())
)
BLACKLIST_FEED = Table(
    "blacklist_feed", schema_of(extract_date=DATE, **BLACKLIST_SHEET.types())
)

LANDING_FILES = Table(
    "landing_files",
    schema_of(file_path=TEXT, modified_at=TIMESTAMP, content=BinaryType()),
    key=("file_path",),
)
LOAD_LOG = Table(
    "load_log",
    schema_of(folder=TEXT, batch_date=DATE, status=TEXT, logged_at=TIMESTAMP),
)
CASE_VERDICTS = Table(
    "case_verdicts",
    schema_of(case_id=LONG, trans_id=TEXT, opened_at=TIMESTAMP, is_fraud=INT),
    key=("case_id",),
)

TERMINALS = Entity.of(
    "terminals",
    CARD_FEED,
    terminal_id="terminal",
    terminal_type="terminal_type",
    terminal_city="city",
    terminal_address="address",
)
CARDS = Entity.of("cards", CARD_FEED, card_num="card", account_num="account")
TRANSACTIONS = Entity.of(
    "transactions",
    CARD_FEED,
    trans_id="trans_id",
    trans_date="date",
    card_num="card",
    oper_type="oper_type",
    amt="amount",
    oper_result="oper_result",
    terminal="terminal",
)
ACCOUNTS = Entity.of(
    "accounts",
    CARD_FEED,
    account_num="account",
    valid_to="account_valid_to",
    client="client",
)
CLIENTS = Entity.of(
    "clients",
    CARD_FEED,
    client_id="client",
    last_name="last_name",
    first_name="first_name",
    patronymic="patronymic",
    date_of_birth="date_of_birth",
    passport_num="passport",
    passport_valid_to="passport_valid_to",
    phone="phone",
)
ENTITIES = (TERMINALS, CARDS, TRANSACTIONS, ACCOUNTS, CLIENTS)
# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    (TRANSACTIONS, "card_num", CARDS),
    (TRANSACTIONS, "terminal", TERMINALS),
    (CARDS, "account_num", ACCOUNTS),
    (ACCOUNTS, "client", CLIENTS),
)

BLACKLIST = Table(
    "blacklist",
    schema_of(
        passport_num=TEXT, entry_dt=DATE, create_dt=TIMESTAMP, update_dt=TIMESTAMP
    ),
)
REPORT = Table(
    "report",
    schema_of(
        event_dt=TIMESTAMP,
        passport=TEXT,
        fio=TEXT,
        phone=TEXT,
        event_type=TEXT,
        report_dt=TIMESTAMP,
    ),
    dated_by="event_dt",
)
# The same physical table with lineage columns for each finding; these are null in imported rows.
TRACED_REPORT = replace(
    REPORT,
    schema=schema_of(extract_date=DATE, client=TEXT, rule_id=INT, **REPORT.types()),
)
RULES = Table("rules", schema_of(id=INT, event_type=TEXT), key=("id",))

WAREHOUSE_TABLES = (*ENTITIES, BLACKLIST, REPORT, RULES)
