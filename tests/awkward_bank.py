"""Synthetic bank data sampled from small sets of edge-case values, so nulls, ties and duplicates are common."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa

from tests.support import parse_utc, run_id
from txnmart import schemas
from txnmart.schemas import TableSpec

WATERMARK_TS = parse_utc("2026-01-20 12:00")
INGESTION_TIMES = [
    parse_utc(text)
    for text in (
        "2026-01-25",
        "2026-01-31 23:59:59.999999",
        "2026-02-01",
        "2026-02-05",
        "2026-03-01",
    )
]
EDGE_CASE_TIMES = [
    None,
    parse_utc("1969-12-31 23:59:59.5"),
    WATERMARK_TS,
    parse_utc("2026-02-01"),
]
FUTURE_BOUNDARY_TIMES = [
    parse_utc("2026-04-01"),
    parse_utc("2026-04-01 00:00:00.000001"),
    parse_utc("2099-12-31"),
]
EDGE_CASE_AMOUNTS = [
    None,
    *map(
        Decimal, ("0", "-5.50", "0.01", "4999999.99", "5000000", "9999999999999999.99")
    ),
]
EDGE_CASE_CURRENCIES = [
    None,
    "",
    " ntd\u3000",
    "\x1ftwd\x85",
    "\u200bUSD",
    "T WD",
    "ＴＷＤ",
    "NTDX",
    "eur\xa0",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " \t",
    "Ada  T",
    " ada\x0b\r\ntest ",
    "測\u3000試",
    "Zoë\xa0Test",
    "\U0001f600",
    "\uffee",
    "x" * 1200,
]
STATUS_VALUES = [None, "", "active", "active", "active", "ACTIVE", "closed"]

EVENTS = pa.table(
    {
        "event_id": [0, 7, 7, -5, 1234567890123456, -(2**63), 8, 9, 10, 11],
        "ts": pa.array(
            [parse_utc("2026-03-08 02:30:00.000001").replace(tzinfo=None)] * 9 + [None],
            pa.timestamp("us"),
        ),
        "user_id": [1, None, None, -3, 123456789012, 0, 1, 1, 1, 1],
        "event_type": ["click", None, None, "", " buy ", "a", "a", "a", "a", "a"],
        "value": [
            1.005,
            None,
            None,
            -2.675,
            float("nan"),
            float("inf"),
            1e16,
            9e15,
            0.004,
            0.1 + 0.2,
        ],
    }
)


class _BankDataGenerator(random.Random):
    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.06
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def some_id(self, prefix: str, num_ids: int) -> str | None:
        """Return a random ID, skewed so that ID 1 is a hot key."""
        id_number = 1 if self.random() < 0.3 else self.randint(1, num_ids)
        return self.mostly(
            f"{prefix}{id_number}",
            [
                None,
                "",
                f" {prefix.lower()}{id_number}",
                f"{prefix}{num_ids + id_number}",
            ],
        )

    def delivery(self) -> dict:
        """Return metadata for one of eight batches. Batches can span two ingestion times or share a start time."""
        batch_index = self.randrange(8)
        return {
            "run_id": run_id(900 - batch_index),
            "ingestion_time": INGESTION_TIMES[batch_index // 2 + self.randrange(2)],
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 20)

    def payment(self, base_time: datetime) -> dict:
        txn_time = base_time + timedelta(
            seconds=self.choice([0, 0.000001, 59, 60, 60.000001, 930, 961, 990])
        )
        txn_type = self.choice(["purchase", f"kind {self.randrange(14)}"])
        return {
            "txn_time": self.mostly(txn_time, EDGE_CASE_TIMES),
            "amount": self.mostly(
                Decimal(self.choice([1000, 1000, self.randint(1, 10**6)])) / 100,
                EDGE_CASE_AMOUNTS,
            ),
            "txn_type": self.mostly(txn_type, [None, "Purchase", ""], 0.2),
            "status": self.choice(["success", "success", "failed", "FAILED", None]),
            "source_system": self.choice(["CC", "ATM", "ATM", "cc"]),
        }

    def raw_transaction(self) -> dict:
        batch = self.delivery()
        row = batch | self.payment(
            batch["ingestion_time"] - timedelta(days=self.choice([0, 1, 1, 9]))
        )
        is_latest_ingestion = batch["ingestion_time"] == INGESTION_TIMES[-1]
        return row | {
            "txn_id": self.mostly(f"T{self.randrange(1200)}", [None, "", "T0"]),
            "txn_time": self.mostly(
                row["txn_time"],
                FUTURE_BOUNDARY_TIMES,
                0.15 if is_latest_ingestion else 0,
            ),
            "source_system": self.mostly(row["source_system"], [None, ""]),
            "currency": self.mostly(
                self.choice(["TWD", "USD"]), EDGE_CASE_CURRENCIES, 0.15
            ),
            "account_id": self.some_id("A", 20),
            "customer_id": self.some_id("C", 40),
            "channel_id": self.some_id("CH", 3),
            "merchant_id": self.some_id("M", 15),
        }

    def master_rows(self, spec: TableSpec, prefix: str, num_ids: int) -> list[dict]:
        natural_key = spec.columns[0]
        versions = [
            self.attributes()
            | self.delivery()
            | {natural_key: self.some_id(prefix, num_ids)}
            for _ in range(num_ids * 4)
        ]
        return self.with_copies(versions)

    def attributes(self) -> dict:
        def random_token() -> str | None:
            token_id = self.randrange(400)
            return self.choice([None, "", " ", f"tok{token_id}", f" TOK{token_id} "])

        return {
            **{
                name: self.choice(EDGE_CASE_NAMES)
                for name in ("name", "name_std", "merchant_name", "channel_name")
            },
            **{name: random_token() for name in ("id_hash", "phone", "email")},
            **{
                name: self.choice([None, "a", "B"])
                for name in ("risk_level", "account_type", "channel_type")
            },
            "customer_id": self.some_id("C", 40),
            "open_date": self.choice([None, date(2020, 2, 29), date(2021, 1, 1)]),
            "mcc": self.mostly("0742", [None, "5411"], 0.2),
            "status": self.choice(STATUS_VALUES),
            "source_system": self.choice([None, "CORE"]),
        }

    def dimension_rows(self, spec: TableSpec, prefix: str, num_ids: int) -> list[dict]:
        surrogate_key, natural_key = spec.columns[:2]
        return [
            self.attributes()
            | {
                surrogate_key: 2**40 + i,
                natural_key: f"{prefix}{i}",
                "updated_at": parse_utc("2025-12-01"),
            }
            for i in range(1, num_ids * 2)
            if i % 3
        ]

    def fact(self, index: int) -> dict:
        orphan_keys = [None, 2**40 + self.randrange(100, 5000)]
        cardinalities = {
            "account_sk": 8,
            "customer_sk": 40,
            "channel_sk": 3,
            "merchant_sk": 29,
        }
        return self.payment(
            parse_utc("2025-08-31 23:59")
            + timedelta(days=self.choice([0, 1, 31, 100, 146]))
        ) | {
            "txn_id": f"T{index * 3}",
            "currency_std": self.mostly("TWD", ["USD", None], 0.3),
            **{
                name: self.mostly(2**40 + self.randint(1, size), orphan_keys, 0.2)
                for name, size in cardinalities.items()
            },
            "run_id": self.mostly(run_id(index % 4), [None, run_id(5000)], 0.3),
            "created_at": parse_utc("2025-12-31"),
        }

    def logged_run(self, index: int) -> dict:
        start_time = parse_utc("2025-06-01") + timedelta(
            hours=self.randrange(120), microseconds=self.choice([0, 999_999])
        )
        duration_seconds = self.choice(
            [0, 0.05, 0.15, 0.25, 12.350001, -3, self.random() * 900]
        )
        watermarks = [
            None,
            parse_utc("2025-05-01"),
            parse_utc("2025-05-02"),
            parse_utc("2025-05-02"),
            parse_utc("2027-01-01"),
        ]
        raw_count = self.choice([0, 800, 800, 4000, 2**33])
        return {
            "run_id": run_id(index),
            "pipeline_name": self.mostly(
                "transactions", ["Transactions", "office ", f"office {index}"], 0.4
            ),
            "start_time": start_time,
            "end_time": self.mostly(
                start_time + timedelta(seconds=duration_seconds), [None], 0.15
            ),
            "status": self.choice(
                [
                    "success",
                    "success",
                    "success",
                    "failed",
                    "failed",
                    "running",
                    "Success",
                ]
            ),
            "watermark_start": self.choice(watermarks),
            "watermark_end": self.choice(watermarks),
            "rows_raw": self.mostly(raw_count, [None], 0.1),
            "rows_stg": self.mostly(raw_count, [None, 1]),
            "rows_mart": self.mostly(raw_count, [None, 1, 3, 107], 0.5),
            "rows_quarantine": self.choice([0, 0, None, 5]),
            "error_message": self.choice([None, "line one\nline two"]),
            "created_at": parse_utc("2025-05-31"),
        }


def tables(seed: int = 1) -> dict[TableSpec, list[dict]]:
    generator = _BankDataGenerator(seed)
    entities = [
        (schemas.RAW_CUSTOMERS, schemas.DIM_CUSTOMER, "C", 40),
        (schemas.RAW_ACCOUNTS, schemas.DIM_ACCOUNT, "A", 20),
        (schemas.RAW_MERCHANTS, schemas.DIM_MERCHANT, "M", 15),
        (schemas.RAW_CHANNELS, schemas.DIM_CHANNEL, "CH", 3),
    ]
    watermarks = {
        "transactions": WATERMARK_TS,
        "Transactions": None,
        "transactions ": parse_utc("2030-01-01"),
        "é": WATERMARK_TS,
    }
    return {
        schemas.RAW_TRANSACTIONS: generator.with_copies(
            [generator.raw_transaction() for _ in range(900)]
        ),
        **{
            master: generator.master_rows(master, prefix, num_ids)
            for master, _, prefix, num_ids in entities
        },
        **{
            dimension: generator.dimension_rows(dimension, prefix, num_ids)
            for _, dimension, prefix, num_ids in entities
        },
        schemas.FACT: [generator.fact(i) for i in range(400)],
        schemas.RUN_LOG: [generator.logged_run(i) for i in range(230)],
        schemas.ETL_STATE: [
            {
                "pipeline_name": name,
                "last_watermark": watermark,
                "updated_at": parse_utc("2025-12-31 01:02:03.9"),
            }
            for name, watermark in watermarks.items()
        ],
    }
