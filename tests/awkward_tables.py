"""Small input tables in which nearly every value is an edge case.

All names, addresses and corrupted lines are synthetic. Values are sampled from small pools, so
that exact boundary values and key collisions occur frequently.
"""

from datetime import date, datetime
from decimal import Decimal
from random import Random
from typing import Any

from rowsteward.operators.pairs import MAX_ARRAY_CHOICES, ROWS_PER_SALT
from rowsteward.plans.access.tables import PRIVILEGES
from rowsteward.plans.campus.tables import DUMPED_TABLES
from rowsteward.plans.shop.tables import ORDER_STATUSES
from rowsteward.schema.types import get_base_type, get_type_length

Records = list[dict[str, Any]]


def _parse_decimals(text: str) -> list[Decimal | None]:
    return [*map(Decimal, text.split()), None]


def _boundary_length_strings(limit: int) -> list[str]:
    return ["é" * limit, "😀" * limit + "  ", "x" * (limit + 1), "x" * limit + " ", " "]


EMPLOYEE_IDS = [-5, 0, *range(1, 118), 2**40]
DEPARTMENT_IDS = [*range(100, 115), 2**35]
DEPARTMENT_NAMES = [
    "IT",
    "IT",
    "it",
    "IT ",
    "Sales",
    "Senior",
    "Junior",
    "Management",
    "",
    None,
]
NAMES = [
    "Sam",
    "J",
    "Jo",
    "sam",
    "Straße",
    "Ünal",
    "",
    None,
    *_boundary_length_strings(50),
]
EMAILS = [f"p{n}@mail.example" for n in range(25)] + [
    "P1@mail.example",
    "é",
    "",
    None,
    "x" * 101,
]
DATES = [
    *map(
        date.fromisoformat,
        "1500-03-01 2019-12-31 2020-01-01 2020-01-02 2020-02-29".split(),
    ),
    *map(
        date.fromisoformat,
        "2021-02-28 2022-12-31 2023-01-01 2023-01-02 2024-12-31".split(),
    ),
    *map(
        date.fromisoformat,
        "2025-01-01 2026-02-28 2027-02-27 2027-02-28 2028-02-29".split(),
    ),
    None,
]
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 1),
]
PRICES = _parse_decimals("-1 0 0.01 5 5 10 10 99999999.99")

EMPLOYEE_VALUES = {
    "first_name": NAMES,
    "last_name": NAMES,
    "email": EMAILS,
    "department": DEPARTMENT_NAMES,
    "dept_id": [*DEPARTMENT_IDS[:9], 101, 101, 999, None],
    "salary": _parse_decimals(
        "-99999999.99 -0.06 0 0.05 0.06 36363.63 36363.64 39999.99 40000 45454.54 45454.55 50000"
        " 54545.46 55000 60000 65000 70000 72727.27 72727.28 99999999.99"
    ),
    "hire_date": DATES,
    "status": [
        "Active",
        "Inactive",
        "Terminated",
        "inactive",
        "On Leave",
        "s" * 21,
        "",
        None,
    ],
    "manager_id": [*EMPLOYEE_IDS, 777, 778, None, None, None],
    "age": [-1, 17, 18, 40, 65, 66, 2**31 - 1, None],
}

# For each type, a pair of (valid values, borderline or malformed values).
FIELD_TEXTS = {
    "bigint": (
        ["7", "-0", "007", str(2**63 - 1), str(-(2**63))],
        [str(2**63), "+1", "1.0", "١"],
    ),
    "int": (
        ["32767", "32768", "-32768", "-32769", "2147483647"],
        ["2147483648", "1e3", "1\n"],
    ),
    "smallint": (["32767", "-32768", "0" * 30 + "3"], ["32768", " 1", "-"]),
    "decimal": (
        ["1", "-0.004", "0.005", "-2.25", "9.994" + "9" * 45, "0" * 45 + "1.5"],
        ["9.995", "999.95", "999999.995", "9" * 45, ".5", "5.", "1e1", "NaN"],
    ),
    "boolean": (["t", "F", "tRuE", "false"], ["yes", "1", "t ", "falſe"]),
    "date": (
        ["2024-02-29", "2023-1-5", "0001-01-01", "1582-10-10", "9999-12-31"],
        [
            "2023-02-29",
            "0000-01-01",
            "2023-13-01",
            "23-01-01",
            "2023-01",
            "2023-01-01 ",
        ],
    ),
    "time": (
        ["00:00:00", "23:59:59", "08:05:09"],
        ["24:00:00", "8:05:09", "12:00:60", "12:00"],
    ),
    "interval": (["00:00:00", "99:59:59"], ["100:00:00", "-01:00:00", "01:60:00"]),
    "timestamp_ntz": (
        [
            "2023-12-31 23:59:59",
            "2024-1-1 00:00:00",
            "2024-03-10 02:30:00",
            "0001-01-01 00:00:00",
        ],
        [
            "2024-01-01",
            "2024-01-01T00:00:00",
            "2024-01-01 00:00:00+00",
            "2023-02-29 00:00:00",
        ],
    ),
    "timestamp": (
        [
            "2024-03-10 02:30:00-05",
            "2024-11-3 01:30:00+15:59",
            "1500-01-01 00:00:00-00:30",
        ],
        ["2024-01-01 00:00:00", "2024-01-01 00:00:00+16", "2024-01-01 00:00:00Z"],
    ),
    "string": (["", " ", "\\n", "two\nlines", "\\N "], ["\\n"]),
}


def generate_edge_case_tables(seed: int) -> dict[str, Records]:
    random = Random(seed)
    return (
        _generate_staffing_tables(random)
        | _generate_shop_tables(random)
        | _generate_campus_tables(random)
        | _generate_access_tables(random)
    )


def generate_skewed_tables(seed: int) -> dict[str, Records]:
    """Generate tables with a hot department and a hot schema that need salting on both join sides.

    The number of locations also exceeds ``MAX_ARRAY_CHOICES``.
    """
    random = Random(seed)
    tables = generate_edge_case_tables(seed)
    extra_ids = range(10_000, 10_000 + ROWS_PER_SALT + 20)
    for employee in tables["employees"][: ROWS_PER_SALT + 1]:
        employee["dept_id"] = 101
    tables["projects"] += _sample_records(
        random, "project_id", extra_ids, dept_id=[101]
    )
    site_ids = range(10_000, 10_001 + MAX_ARRAY_CHOICES)
    tables["departments"] += [{"dept_id": n, "location": f"site {n}"} for n in site_ids]
    tables["db_objects"] += _sample_records(
        random,
        "object_id",
        extra_ids,
        schema_name=["a"],
        object_name=["t1", "t9"],
        object_type=["table"],
        owner_role=["role1"],
        created_seq=extra_ids,
    )
    schema_grant = {
        "action": "grant",
        "kind": "privilege",
        "granted": "SELECT",
        "schema_name": "a",
    }
    tables["access_log"] += [
        schema_grant | {"seq": n, "logged_at": TIMESTAMPS[0], "grantee": f"user{n}"}
        for n in extra_ids
    ]
    return tables


def _sample_records(random: Random, key: str, ids: Any, /, **pools: Any) -> Records:
    records = [
        {key: n} | {name: random.choice(pool) for name, pool in pools.items()}
        for n in ids
    ]
    random.shuffle(records)
    return records


def _add_duplicates_and_shuffle(random: Random, records: Records) -> Records:
    with_duplicates = records + random.choices(records, k=len(records) // 4)
    return random.sample(with_duplicates, len(with_duplicates))


def _generate_staffing_tables(random: Random) -> dict[str, Records]:
    column_pool = [*EMPLOYEE_VALUES, "emp_id", "Salary", None]
    column_lists = [
        random.choices(column_pool, k=random.randrange(20)) for _ in range(60)
    ]
    changes = _sample_records(
        random,
        "change_no",
        range(-30, 1500, 3),
        changed_at=TIMESTAMPS,
        op=["insert"] * 4 + ["update"] * 5 + ["delete", "delete", "UPDATE", "noop"],
        emp_id=[*EMPLOYEE_IDS[:40], *range(200, 215), *[2] * 15, *[None] * 25],
        set_columns=[*column_lists, None, None, []],
        **EMPLOYEE_VALUES,
    )
    return {
        "employees": _sample_records(random, "emp_id", EMPLOYEE_IDS, **EMPLOYEE_VALUES),
        "employee_changes": _add_duplicates_and_shuffle(random, changes),
        "departments": _sample_records(
            random,
            "dept_id",
            DEPARTMENT_IDS,
            dept_name=DEPARTMENT_NAMES,
            location=["Building A", "Building A", "building a", "", None],
            budget=[-1, 100000, 100001, 2**62, None],
            head_emp_id=[*EMPLOYEE_IDS[:12], 777, None],
        ),
        "projects": _sample_records(
            random,
            "project_id",
            range(40),
            project_name=["Refit", "Refit", "refit", "100%s $1", "", None],
            dept_id=[*DEPARTMENT_IDS[:4], *DEPARTMENT_IDS[6:13], 999, None],
            budget=_parse_decimals(
                "-0.05 0 50000 75000 75000.01 100000 150000 150000.01 9999999999.99"
            ),
            start_date=DATES,
            end_date=DATES,
            status=["Active", "Active", "active", "Closed", None],
        ),
        "assignments": _sample_records(
            random,
            "assignment_id",
            range(2**62, 2**62 + 400),
            employee_id=[*EMPLOYEE_IDS[:50], *[1] * 25, 777, None],
            project_id=[*range(30), *[1] * 15, 555, None],
            hours_worked=_parse_decimals("-9999.9 -0.1 0 0.1 0.2 75 150 9999.9"),
            assignment_date=DATES,
            recorded_at=[*TIMESTAMPS, None],
        ),
    }


def _generate_shop_tables(random: Random) -> dict[str, Records]:
    ids = [*range(40), None]
    names = ["Sam"] * 20 + NAMES
    return {
        "shop_customers": _sample_records(
            random,
            "row_no",
            range(-10, 110),
            customer_id=ids,
            name=names,
            email=EMAILS,
            phone=names,
            registration_date=DATES,
        ),
        "shop_products": _sample_records(
            random,
            "row_no",
            range(120),
            product_id=[*ids, 50, 51],
            name=names,
            description=[None] * 15 + _boundary_length_strings(100),
            price=PRICES,
            discount_price=PRICES,
            stock_quantity=[-1, 0, 0, 5, 5, 5, None],
        ),
        "shop_orders": _sample_records(
            random,
            "row_no",
            range(150),
            order_id=[*range(90), None],
            customer_id=[*ids, 99],
            order_date=DATES,
            total_amount=PRICES,
            status=[*ORDER_STATUSES * 3, "Cancelled", "pending" + " " * 20, None],
        ),
        "order_details": _sample_records(
            random,
            "row_no",
            range(400),
            order_detail_id=[*range(150), None],
            order_id=[*range(10, 100), None, None],
            product_id=[*ids, 99],
            quantity=[-1, 0, 1, 1, 1, 2, 2, 2**31 - 1, None],
            unit_price=PRICES,
        ),
    }


def _generate_campus_tables(random: Random) -> dict[str, Records]:
    def sample_field(column_type: str) -> str:
        if get_base_type(column_type) in FIELD_TEXTS:
            valid_values, borderline_values = FIELD_TEXTS[get_base_type(column_type)]
        else:
            valid_values = ["", "a", "A "]
            borderline_values = _boundary_length_strings(get_type_length(column_type))
        return random.choice(
            [*borderline_values, ""]
            if random.random() < 0.08
            else [*valid_values, "\\N", "\\D"]
        )

    lines = []
    for line_no in random.sample(range(2000), 2000):
        spec = random.choice(DUMPED_TABLES)
        fields = [sample_field(column.type) for column in spec.fields]
        if random.random() < 0.8:
            fields[0] = str(random.randrange(400))
        line = "\t".join(fields)
        lines.append(
            {
                "line_no": line_no,
                "table_name": random.choice(
                    [spec.name] * 30 + [spec.name.upper(), "lockers"]
                ),
                "line": random.choice([line] * 30 + [line + "\t", line[:9], "", None]),
            }
        )
    return {"campus_dump": lines}


def _generate_access_tables(random: Random) -> dict[str, Records]:
    roles = [f"role{n}" for n in range(24)] + ["Role1", "", "pg_monitor", "pgadmin"]
    schemas = ["a", "b", "A"]
    object_names = ["t1", "t2", "t3", "T1", ""]
    granted_by_kind = {
        "privilege": (
            range(0, 1200, 4),
            [*PRIVILEGES, "ALL", "ALL", "select", "USAGE"],
        ),
        "membership": (range(1, 1200, 16), roles),
        "attribute": (
            range(2, 1200, 32),
            ["LOGIN", "CREATEDB", "CREATEROLE", "SUPERUSER"],
        ),
        "Membership": (range(3, 1200, 160), [*roles, "SUPERUSER"]),
    }
    log = []
    for kind, (sequence_numbers, granted) in granted_by_kind.items():
        log += _sample_records(
            random,
            "seq",
            sequence_numbers,
            logged_at=TIMESTAMPS,
            action=["grant"] * 6 + ["revoke"] * 3 + ["GRANT"],
            kind=[kind],
            grantee=roles[:6] if kind == "privilege" else roles,
            granted=granted,
            schema_name=[*schemas, "gone", None],
            object_name=[*object_names, None, None],
        )
    objects = _sample_records(
        random,
        "object_id",
        range(20),
        schema_name=schemas,
        object_name=object_names,
        object_type=["table", "view"],
        owner_role=[*roles, "absent_owner"],
        created_seq=range(0, 1200, 4),
    )
    return {
        "db_objects": objects,
        "access_log": _add_duplicates_and_shuffle(random, log),
    }
