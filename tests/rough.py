"""Generate a deliberately corrupted copy of the extracts for testing.

The copy has extra nulls, NaNs, duplicate rows and hot keys covering a third of a table, with rows
in random order across several files. Only the primary keys stay intact.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from riskframe.sources.schemas import EXTRACT_SCHEMAS

PRIMARY_KEYS = {
    "proposals": "proposal_id",
    "lives": "la_info_id",
    "customer_records": "customer_id",
    "components": "component_id",
    "policies": "policyid",
    "coverages": "change_id",
    "premium_payments": "bill_id",
}

# Groups of columns that share a hot key, whose value is the mode of the group's first column.
HOT_KEYS = (
    ("claims.agentnumber", "proposals.agent_code", "policies.agentid_agsale"),
    ("claims.la_num", "customer_records.client_code", "coverages.lifcnum"),
    ("claims.polno", "coverages.policyid", "premium_payments.policyid"),
    (
        "answers.proposal_number",
        "legacy_decisions.proposal_num",
        "engine_outcomes.proposal_number",
    ),
    ("components.la_info_id",),
)

NUM_FILES = 3


def write_dirty_copy(source: Path, target: Path) -> None:
    rng = np.random.default_rng(1)
    tables = {
        name: pq.read_table(source / f"{name}.parquet") for name in EXTRACT_SCHEMAS
    }
    hot_values = {}
    for columns in HOT_KEYS:
        name, column = columns[0].split(".")
        hot_values |= dict.fromkeys(
            columns, pc.mode(tables[name][column])[0]["mode"].as_py()
        )

    def inject_value(values, replacement, fraction):
        mask = pa.array(rng.random(len(values)) < fraction)
        return pc.if_else(mask, pa.scalar(replacement, values.type), values)

    for name, table in tables.items():
        columns = {}
        for column in table.column_names:
            values = table[column].combine_chunks()
            if f"{name}.{column}" in hot_values:
                values = inject_value(values, hot_values[f"{name}.{column}"], 1 / 3)
            if pa.types.is_floating(values.type):
                values = inject_value(values, float("nan"), 0.01)
            if column not in (PRIMARY_KEYS.get(name), "sheet"):
                values = inject_value(values, None, 0.02)
            columns[column] = values

        order = rng.permutation(len(table))
        if name not in PRIMARY_KEYS:
            order = np.concatenate([order, order[: len(order) // 20]])
        table_dir = target / f"{name}.parquet"
        table_dir.mkdir()
        for part_id, indices in enumerate(np.array_split(order, NUM_FILES)):
            pq.write_table(
                pa.table(columns).take(indices), table_dir / f"part-{part_id}.parquet"
            )
