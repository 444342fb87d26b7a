"""Generate small edge-case datasets that still conform to their schemas. All people and claims are synthetic.

Keys are skewed: one hot key of each kind holds a third of the rows. The data includes nulls in every nullable
column, tied and negative amounts, overlapping versions, boundary dates, and truncated or irregularly quoted files.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payerlake.sources.datasets import DATASETS

NAMES = [
    "Ana",
    " ana ",
    "Émile",
    "éMILE",
    'O"Neil, Jr',
    "Li\nWei",
    "𝒵oë",
    "back\\slash",
    "",
]
CODES = [
    "E11.9",
    "E11.6",
    "e11",
    " I10",
    "I10",
    "J4",
    "Z99.1",
    "K21",
    "M54",
    "N18",
    "é𝒵1.2",
    "",
]
CONDITIONS = [None, None, "", " ", "I10", "E11.9|e11.6| I10 |", "|", "é𝒵1.2|J4"]
PLANS = ["HMO", "PPO", "EPO", "POS"]
STATUSES = ["SUBMITTED", "PENDING", "APPROVED", "DENIED", "DENIED", "PAID"]
ZIP_CODES = ["12345", "12345-6789", "98765", "𝒵𝒵𝒵𝒵𝒵"]
BOUNDARY_DATES = [
    date(2021, 12, 31),
    date(2022, 1, 1),
    date(2027, 12, 31),
    date(2028, 1, 1),
    date(2024, 2, 29),
]

INVALID_VALUES = [
    None,
    "",
    "NA",
    "null",
    "#N/A N/A",
    " ",
    "x",
    "1234",
    "12345678901",
    "-0.001",
    "1e10",
    "1d",
    "inf",
]
INVALID_VALUES += [
    "2024-02-30",
    "2024-1-5",
    "0000-01-01",
    "1899-12-31",
    "2099-01-01",
    "2024-01-05 00:00:01",
    "5.00\n",
]
INVALID_VALUES += [
    "9999999999.995",
    "9999999999.994",
    "-0",
    ".5",
    "7.",
    "+1E2",
    "１２",
    "01/31/2024",
    " $1,200.50 ",
]


def write_datasets(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write one Parquet file per dataset. Datasets missing from ``tables`` are written with no rows."""
    for name, ddl in DATASETS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def key(self, prefix: str, cardinality: int) -> str:
        index = 0 if self.random() < 1 / 3 else self.randrange(cardinality)
        return self.choices(
            [f"{prefix}-{index:010X}", f"{prefix.lower()}-{index} ", ""], [60, 1, 1]
        )[0]

    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def day(self) -> date:
        return (
            self.choice(BOUNDARY_DATES)
            if self.random() < 0.1
            else date(2023, 1, 1) + timedelta(self.randrange(1_096))
        )

    def instant(self, day: date) -> datetime:
        micros = self.choice([0, 1, -1, 3_600_000_000, self.randrange(86_400_000_000)])
        return datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(
            microseconds=micros
        )

    def money(self) -> Decimal:
        return Decimal(
            self.choice([0, 5, 10_000, 10_000, 500_000, self.randrange(900_000)])
        ).scaleb(-2)

    def patient(self) -> dict:
        patient_id = self.key("PAT", 90)
        patient_rng = random.Random(f"{patient_id}{self.randrange(2)}")
        return {
            "patient_id": patient_id,
            "first_name": patient_rng.choice(NAMES[:-1]),
            "last_name": patient_rng.choice(NAMES[:-1]),
            "date_of_birth": patient_rng.choice(
                [
                    date(2008, 2, 28),
                    date(2008, 2, 29),
                    date(1961, 3, 1),
                    date(1900, 1, 1),
                ]
            ),
            "gender": patient_rng.choice("MFO"),
            "plan_type": patient_rng.choice(PLANS),
            "plan_start_date": date(2022, 1, 1),
            "zip_code": patient_rng.choice(ZIP_CODES),
            "chronic_conditions": patient_rng.choice(CONDITIONS),
        }

    def claim(self) -> dict:
        approved_amount, claim_amount = sorted([self.money(), self.money()])
        return {
            "claim_id": self.key("CLM", 250),
            "patient_id": self.key("PAT", 100),
            "encounter_id": self.key("ENC", 450),
            "claim_date": self.day(),
            "diagnosis_code": self.choice(CODES[:-1]),
            "procedure_code": self.choice(
                [None, "CPT-1", "CPT-1", 'see "note",\r\nbelow']
            ),
            "claim_amount": claim_amount,
            "approved_amount": approved_amount,
            "claim_status": self.choice(STATUSES),
            "provider_id": self.key("PROV", 12),
        }

    def encounter(self) -> dict:
        admit_date = self.day()
        return {
            "encounter_id": self.key("ENC", 450),
            "patient_id": self.key("PAT", 100),
            "admit_date": admit_date,
            "discharge_date": self.maybe(
                admit_date + timedelta(self.choice([0, 0, 1, 2, 30, 31]))
            ),
            "encounter_type": self.choice(
                ["INPATIENT", "ER", " er ", "outpatient", "HOME"]
            ),
            "facility_id": self.key("FAC", 5),
            "is_readmission": self.random() < 0.3,
        }

    def as_sent(self, record: dict, dirt: float) -> dict:
        raw_record = {
            name: None if value is None else str(value) or "x"
            for name, value in record.items()
        }
        for name, text in raw_record.items():
            if text and self.random() < 0.1:
                format_variants = {
                    "date": f"{text}T00:00:00",
                    "amount": f"+{text}",
                    "status": text.lower(),
                }
                raw_record[name] = format_variants.get(name.rsplit("_")[-1], text)
        while self.random() < dirt:
            raw_record[self.choice(list(raw_record))] = self.choice(INVALID_VALUES)
        return raw_record

    def feed(self, make_record, count: int) -> list[dict]:
        batch_dates = [
            date(2026, 1, 5) + timedelta(offset)
            for offset in (0, 1, 2, 30, 60, 61, 62, 121, 122, 150)
        ]
        rows = []
        for row_id in range(count):
            batch_date = self.choice(batch_dates)
            fields = self.as_sent(
                make_record(),
                dirt=0.5 if batch_dates.index(batch_date) in (0, 3, 4, 9) else 0.02,
            )
            if rows and self.random() < 0.05:
                fields = {name: rows[-1][name] for name in [*fields, "batch_date"]}
            rows.append(
                {
                    "row_id": row_id,
                    "batch_date": batch_date,
                    "source_file": self.choice(["a.csv", "b.csv"]),
                    **fields,
                }
            )
        return rows + self.choices(rows, k=count // 10)

    def csv_text(self, make_record, dirt: float) -> str:
        def format_field(field: str | None) -> str:
            needs_quotes = field and (
                any(delimiter in field for delimiter in ",\r\n") or self.random() < 0.1
            )
            return '"' + field.replace('"', '""') + '"' if needs_quotes else field or ""

        rows = [
            self.as_sent(make_record(), dirt)
            for _ in range(self.choice([0, 12, 25, 25]))
        ]
        header = list(make_record())
        if self.random() < 0.4:
            header = self.sample(header, len(header)) + self.choice(
                [[], ["note"], [header[0]], ["a.b", "", "c,d"]]
            )
        if dirt > 0.1 and self.random() < 0.3:
            header[1] = header[1].upper()
        lines = [
            header,
            *[[row.get(name, "n/a") for name in header] for row in rows + rows[:2]],
        ]
        line_ending = self.choice(["\n", "\r\n", "\r", "\n\n"])
        text = line_ending.join(",".join(map(format_field, line)) for line in lines)
        return self.choice(["", "\ufeff"]) + text + self.choice(["", line_ending])

    def landing_files(self) -> list[dict]:
        record_factories = {
            "patients": self.patient,
            "claims": self.claim,
            "encounters": self.encounter,
        }
        files = []
        for day, corruption_rate in enumerate([0.02, 0.02, 0.5, 0.02], start=1):
            for entity, make_record in record_factories.items():
                texts = [self.csv_text(make_record, corruption_rate) for _ in range(3)]
                senders = ["north", "sü d%2F*", "north", "north"]
                files += [
                    (day, entity, f"{sender}/{entity}.csv", text)
                    for sender, text in zip(senders, texts + texts)
                ]
        invalid_texts = [
            None,
            "",
            "\ufeff\r\n",
            'claim_id,b\n1,"cut off',
            "claim_id\n1,2\n",
            'claim_id,"b',
        ]
        files += [(2, "claims", "north/claims.csv", text) for text in invalid_texts]
        files += [
            (1, "", "north/claims.csv", 'a,b\n1\n"x"y,z"\n1,NA\n'),
            (1, "Notes", "n.csv", "a\n1\n"),
        ]
        files += [(1, "Notes", "n.csv", "a\n")]
        columns = ("file_id", "batch_date", "entity", "source_file", "file_text")
        return [
            dict(zip(columns, (file_id, date(2026, 1, day), *rest)))
            for file_id, (day, *rest) in enumerate(files)
        ]

    def stored(self, record: dict, overrides: dict) -> dict:
        return {name: self.maybe(value) for name, value in record.items()} | overrides

    def stored_patient(self, surrogate_key: int) -> dict:
        record, start_date = self.patient(), self.day()
        if self.random() < 0.15:
            record |= {
                "last_name": self.choice(NAMES),
                "date_of_birth": self.choice(BOUNDARY_DATES),
                "zip_code": "",
            }
        effective_to = self.choice(
            [
                None,
                self.instant(start_date + timedelta(self.choice([-3, 0, 1, 90, 400]))),
            ]
        )
        version = {
            "surrogate_key": surrogate_key,
            "effective_from": self.instant(start_date),
            "effective_to": effective_to,
        }
        version["is_current"] = (effective_to is None) != (self.random() < 0.1)
        return self.stored(record, {"patient_id": record["patient_id"], **version})

    def stored_claim(self, index: int) -> dict:
        record = self.claim() | {
            "updated_at": self.instant(self.day()),
            "diagnosis_code": self.choice(CODES),
        }
        record["approved_amount"] *= self.choice([1, 1, 1, 1, -1])
        required_fields = {name: record[name] for name in ("patient_id", "claim_date")}
        return self.stored(
            record, {"claim_id": f"CLM-{index * 2:010X}", **required_fields}
        )

    def stored_encounter(self, index: int) -> dict:
        record = self.encounter() | {"updated_at": self.instant(self.day())}
        if self.random() < 0.05:
            record["discharge_date"] = record["admit_date"] - timedelta(2)
        required_fields = {name: record[name] for name in ("patient_id", "admit_date")}
        return self.stored(
            record, {"encounter_id": f"ENC-{index:010X}", **required_fields}
        )

    def audit_row(self, row_id: int) -> dict:
        batch_date = date(2025, 12, self.choice([1, 2, 3, 7, 20]))
        entity = self.choice(["patient", "claim", "encounter", "claims"])
        fields = self.as_sent(
            {"patient": self.patient, "encounter": self.encounter}.get(
                entity, self.claim
            )(),
            0.5,
        )
        record_json = json.dumps(fields)
        wrong_type_json = json.dumps(
            fields | {self.choice(list(fields)): self.choice([5, [], {}])}
        )
        malformed_records = [
            wrong_type_json,
            record_json[:-1],
            f"{record_json} x",
            f"[{record_json}]",
            "{}",
            "",
        ]
        count_columns = (
            "rows_in",
            "rows_out",
            "rows_rejected",
            "rows_read",
            "rows_inserted",
            "chunks_processed",
        )
        return {
            **dict.fromkeys(("step_id", "log_id", "quarantine_id"), row_id),
            **{
                name: self.maybe(self.choice([0, 7, 2_000_000_000]))
                for name in count_columns
            },
            **{
                name: self.maybe(self.instant(batch_date))
                for name in ("started_at", "finished_at", "quarantined_at")
            },
            "run_id": self.key("RUN", 70),
            "job_name": self.key("JOB", 4),
            "step_name": self.key("STEP", 4),
            "source_file": self.key("FILE", 25),
            "batch_date": batch_date,
            "entity": entity,
            "status": self.choice(
                ["SUCCESS", "SUCCESS", "FAILED", "RUNNING", "failed"]
            ),
            "duration_ms": self.maybe(self.choice([0, 0, -5, self.randrange(5_000)])),
            "file_size_bytes": self.maybe(
                self.choice([0, 262_144, 52_428, 52_429, 2**45])
            ),
            "error_message": self.choice([None, "one\ntwo"]),
            "rejection_reason": self.choice(["bad date", "Bad date", "a; b"]),
            "raw_record": self.choice([record_json] * 8 + malformed_records),
        }

    def budget_line(self, budget_id: int) -> dict:
        amounts = [
            Decimal(0),
            Decimal("-50.25"),
            Decimal(self.randrange(100_000)) / 100,
        ]
        return {
            "budget_id": budget_id,
            "market": self.key("MKT", 5),
            "budget_date": date(2021, 10, 1) + timedelta(self.randrange(2_400)),
            "plan_type": self.maybe(self.choice([*PLANS, *PLANS, "hmo", "(none)"])),
            "budget_members": self.maybe(self.choice([0, -3, 40, 2_000_000_000])),
            **{
                name: self.maybe(self.choice(amounts))
                for name in ("budget_cost", "premium")
            },
        }

    def tables(self) -> dict[str, list[dict]]:
        runs = [self.audit_row(i) | {"run_id": f"RUN-{i:010X}"} for i in range(60)]
        return {
            "landing_files": self.landing_files(),
            "patient_feed": self.feed(self.patient, 400),
            "claim_feed": self.feed(self.claim, 900),
            "encounter_feed": self.feed(self.encounter, 400),
            "stored_patients": [
                self.stored_patient(key) for key in self.sample(range(-50, 1_000), 260)
            ],
            "stored_claims": [self.stored_claim(i) for i in range(1_200)],
            "stored_encounters": [self.stored_encounter(i) for i in range(420)],
            "audit_runs": [
                run | {"started_at": self.instant(run["batch_date"])} for run in runs
            ],
            "audit_steps": [self.audit_row(i) for i in range(200)],
            "audit_files": [self.audit_row(i) for i in range(200)],
            "audit_quarantine": [self.audit_row(i) for i in range(200)],
            "plan_budget": [self.budget_line(i) for i in range(2_000)],
        }
