"""Pure-Python, row-by-row reference implementation of the warehouse, used to verify the Spark jobs."""

import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

from payerlake.functions.text import NULL_TOKENS
from payerlake.plans.entities import CLAIM_STATUSES, ENTITIES, GENDERS, PLAN_TYPES
from tests.support.compare import load_dataset_rows

ENTITY_FIELDS = {entity.name: entity.contract.field_names for entity in ENTITIES}
OPTIONAL_FIELDS = {"chronic_conditions", "procedure_code", "discharge_date"}
ALLOWED_VALUES = {
    "gender": GENDERS,
    "plan_type": PLAN_TYPES,
    "claim_status": CLAIM_STATUSES,
}


def parse_csv_records(text: str) -> tuple[list[list[str]], bool]:
    """Parse CSV text, returning its complete records and whether it ends inside a quoted field."""
    text = text.removeprefix("\ufeff") + "\n"
    rows, row, field, state = [], [], "", "start"
    for character in text:
        if state == "quoted":
            state, field = (
                ("closed", field) if character == '"' else (state, field + character)
            )
        elif character == '"' and state in ("start", "closed"):
            state, field = "quoted", field + ('"' if state == "closed" else "")
        elif character == ",":
            row, field, state = [*row, field], "", "start"
        elif character in "\r\n":
            if row or state != "start":
                rows.append([*row, field])
            row, field, state = [], "", "start"
        else:
            field, state = field + character, "plain"
    return rows, state == "quoted"


def read_csv(text: str | None) -> list[dict] | None:
    """Return CSV records as dicts keyed by column name, or None if the text is missing, empty or malformed."""
    rows, has_unclosed_quote = parse_csv_records(text or "")
    if has_unclosed_quote or not rows or any(len(row) > len(rows[0]) for row in rows):
        return None
    header = rows[0]
    padded_rows = [row + [""] * len(header) for row in rows[1:]]
    return [
        {name: normalize_null(row[header.index(name)]) for name in header}
        for row in padded_rows
    ]


def normalize_null(text: str | None) -> str | None:
    return None if text in NULL_TOKENS else text


def _parse_field(name: str, text: str, parsed_fields: dict, batch_date: date):
    if "date" in name:
        date_match = re.fullmatch(r"(\d{4}-\d\d-\d\d)([T ]00:00:00)?", text, re.ASCII)
        parsed_date = date.fromisoformat(date_match[1] if date_match else "")
        lower_bounds = {
            "date_of_birth": date(1900, 1, 1),
            "discharge_date": parsed_fields.get("admit_date"),
        }
        min_date = lower_bounds.get(name) or date.min
        return (
            parsed_date
            if min_date
            <= parsed_date
            <= (batch_date if name == "date_of_birth" else date.max)
            else None
        )
    if "amount" in name:
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
            return None
        amount = Decimal(text)
        in_range = 0 <= amount < Decimal("9999999999.995")
        return (
            amount
            if in_range and amount <= parsed_fields.get("claim_amount", amount)
            else None
        )
    if name in ALLOWED_VALUES:
        return text.upper() if text.upper() in ALLOWED_VALUES[name] else None
    return text if name != "zip_code" or 5 <= len(text) <= 10 else None


def validate(entity: str, record: dict, batch_date: date) -> tuple[dict, list[str]]:
    """Return a record's typed values and the names of the fields that failed validation."""
    values = {}
    for name in ENTITY_FIELDS[entity]:
        text = normalize_null(record.get(name))
        if name == "is_readmission":
            values[name] = (text or "").lower() in ("true", "1")
        elif text is None:
            values |= {name: None} if name in OPTIONAL_FIELDS else {}
        else:
            try:
                value = _parse_field(name, text, values, batch_date)
            except ValueError:
                value = None
            values |= {} if value is None else {name: value}
    rounded_amounts = {
        name: value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for name, value in values.items()
        if "amount" in name
    }
    return values | rounded_amounts, [
        name for name in ENTITY_FIELDS[entity] if name not in values
    ]


@cache
def landed(data_dir: str) -> list[dict]:
    """Return the landing files in arrival order, each with its parsed ``records``.

    Each file's ``inserted`` maps record numbers to the deduplicated records loaded into bronze.
    """
    seen = defaultdict(set)
    files = sorted(
        load_dataset_rows(data_dir, "landing_files"), key=lambda file: file["file_id"]
    )
    for file in files:
        file["delivery"] = file["batch_date"], file["entity"], file["source_file"]
        file["records"], file["inserted"] = read_csv(file["file_text"]), {}
        file["status"] = (
            "MISSING"
            if file["file_text"] is None
            else "FAILED" if file["records"] is None else "SUCCESS"
        )
        for record_no, record in enumerate(file["records"] or [], start=1):
            if frozenset(record.items()) not in seen[file["delivery"]]:
                seen[file["delivery"]].add(frozenset(record.items()))
                file["inserted"][record_no] = record
    return files


class ReferenceWarehouse:
    """Simulate one daily run per batch date, recording ``runs``, ``steps`` and the final tables."""

    def __init__(self, data_dir: str):
        versions = sorted(
            load_dataset_rows(data_dir, "stored_patients"),
            key=lambda version: version["surrogate_key"],
        )
        self.version_count = len(versions)
        self.silver = {
            "patients": {
                row["patient_id"]: row for row in versions if row["is_current"]
            },
            "claims": {
                row["claim_id"]: row
                for row in load_dataset_rows(data_dir, "stored_claims")
            },
            "encounters": {
                row["encounter_id"]: row
                for row in load_dataset_rows(data_dir, "stored_encounters")
            },
        }
        self.gold = {
            "dim_date": {},
            "dim_patient": {},
            "fact_claims": {},
            "fact_encounters": {},
        }
        self.runs, self.steps = [], []
        for batch_date in sorted({file["batch_date"] for file in landed(data_dir)}):
            files = [
                file for file in landed(data_dir) if file["batch_date"] == batch_date
            ]
            self._sum_up(batch_date, files, self._run(batch_date, files))

    def fact_claims(self) -> list[dict]:
        return [
            {
                name: claim[name]
                for name in ENTITY_FIELDS["claims"]
                if name != "encounter_id"
            }
            | {
                "denied_amount": (
                    claim["claim_amount"] if claim["claim_status"] == "DENIED" else 0
                )
            }
            for claim in self.gold["fact_claims"].values()
        ]

    def _log(
        self,
        batch_date: date,
        step_name: str,
        rows_in=0,
        rows_out=0,
        rows_rejected=0,
        status="SUCCESS",
    ) -> None:
        counts = {
            "rows_in": rows_in,
            "rows_out": rows_out,
            "rows_rejected": rows_rejected,
        }
        self.steps.append(
            {
                "batch_date": batch_date,
                "step_name": step_name,
                "status": status,
                **counts,
            }
        )

    def _run(self, batch_date: date, files: list[dict]) -> str | None:
        batches = {}
        for entity in ENTITY_FIELDS:
            entity_files = [file for file in files if file["entity"] == entity]
            if {file["status"] for file in entity_files} == {"SUCCESS"}:
                batches[entity] = [
                    record
                    for file in entity_files
                    for record in file["inserted"].values()
                ]
                self._log(
                    batch_date,
                    f"extract_bronze_{entity}",
                    sum(len(f["records"]) for f in entity_files),
                    len(batches[entity]),
                )
            else:
                self._log(batch_date, f"extract_bronze_{entity}", status="FAILED")
        if len(batches) < len(ENTITY_FIELDS) or any(
            file["status"] != "SUCCESS" for file in files
        ):
            return "bronze"
        rejected_counts = {
            entity: self._merge(batch_date, entity, batch)
            for entity, batch in batches.items()
        }
        if any(
            10 * rejected_counts[entity] > len(batch)
            for entity, batch in batches.items()
        ):
            return "gate"
        sources = {
            "dim_date": {} if self.gold["dim_date"] else dict.fromkeys(range(2_191)),
            "dim_patient": self.silver["patients"],
            "fact_claims": self._in_calendar("claims", "claim_date"),
            "fact_encounters": self._in_calendar("encounters", "admit_date"),
        }
        for table, rows in sources.items():
            self.gold[table] |= rows
            self._log(batch_date, f"gold_{table}", rows_out=len(rows))
        return None

    def _in_calendar(self, entity: str, date_column: str) -> dict:
        return {
            key: row
            for key, row in self.silver[entity].items()
            if 2022 <= row[date_column].year <= 2027
        }

    def _merge(self, batch_date: date, entity: str, batch: list[dict]) -> int:
        validation_results = [validate(entity, record, batch_date) for record in batch]
        latest_by_key = {
            values[ENTITY_FIELDS[entity][0]]: values
            for values, failed_fields in validation_results
            if not failed_fields
        }
        if entity == "patients":
            current_by_key = self.silver[entity]
            latest_by_key = {
                key: row
                for key, row in latest_by_key.items()
                if not row.items() <= current_by_key.get(key, {}).items()
            }
            self.version_count += len(latest_by_key)
        self.silver[entity] |= latest_by_key
        rejected_count = sum(
            bool(failed_fields) for _, failed_fields in validation_results
        )
        self._log(
            batch_date,
            f"silver_{entity}",
            len(batch),
            len(latest_by_key),
            rejected_count,
        )
        return rejected_count

    def _sum_up(
        self, batch_date: date, files: list[dict], failed_stage: str | None
    ) -> None:
        amounts = [
            claim["approved_amount"] for claim in self.gold["fact_claims"].values()
        ]
        amounts = [amount for amount in amounts if amount is not None]
        self.runs.append(
            {
                "batch_date": batch_date,
                "status": "FAILED" if failed_stage else "SUCCESS",
                "failed_stage": failed_stage,
                "bronze_rows": sum(len(file["inserted"]) for file in files),
                "rejected_rows": sum(
                    step["rows_rejected"]
                    for step in self.steps
                    if step["batch_date"] == batch_date
                ),
                "silver_patients": self.version_count,
                "silver_claims": len(self.silver["claims"]),
                "silver_encounters": len(self.silver["encounters"]),
                **{
                    table: len(self.gold[table])
                    for table in ("dim_patient", "fact_claims", "fact_encounters")
                },
                "total_approved": sum(amounts) if amounts else None,
            }
        )
