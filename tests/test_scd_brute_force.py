"""The Type 2 customer loads against a plain-Python simulation of the same nights."""

import pytest

from shelfwise.plans import calendar as cal
from shelfwise.plans.customers import incoming_customers
from shelfwise.plans.dimensions import (CUSTOMER_ATTRIBUTES, CUSTOMER_CHANGING, CUSTOMER_DIM_COLUMNS,
                                        CUSTOMER_FIXED, CUSTOMER_TRACKED, DimensionLoader)
from shelfwise.session import new_run_dir
from shelfwise.sinks.warehouse import Warehouse
from shelfwise.sources.tables import Sources


def simulate(nights_rows, classified: bool):
    dim, next_key = [], 1
    for night, rows in nights_rows:
        current = {d["customer_id"]: d for d in dim if d["is_current"]}
        inserts = []
        for cid in sorted(rows):
            r, c = rows[cid], current.get(cid)
            if c is None:
                inserts.append(r)
                continue
            if classified:
                fixed = any(c[a] != r[a] for a in CUSTOMER_FIXED)
                version = not fixed and any(c[a] != r[a] for a in CUSTOMER_CHANGING)
            else:
                version = any(c[a] != r[a] for a in CUSTOMER_TRACKED)
            if version:
                c.update(end_date=night, is_current=False, record_modified_date=night)
                inserts.append(r)
        for r in inserts:
            dim.append({"customer_key": next_key, **{a: r[a] for a in ["customer_id", *CUSTOMER_ATTRIBUTES]},
                        "start_date": night, "end_date": None, "is_current": True, "record_created_date": night,
                        "record_modified_date": night})
            next_key += 1
    return sorted(tuple(d[c] for c in CUSTOMER_DIM_COLUMNS) for d in dim)


@pytest.mark.parametrize("classified", [False, True])
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_customer_dimension_matches_simulation(spark, request, folder, classified):
    crm = Sources(spark, request.getfixturevalue(folder)).crm_customers
    nights_rows = [(n, {r["customer_id"]: r.asDict() for r in incoming_customers(crm, n).collect()})
                   for n in cal.CRM_NIGHTS]
    loader = DimensionLoader(Warehouse(spark, new_run_dir(spark, "scd-sim"), fresh=True), spark)
    got = sorted(tuple(r) for r in loader.customer_dim(crm, classified=classified).select(CUSTOMER_DIM_COLUMNS).collect())
    assert got == simulate(nights_rows, classified)
