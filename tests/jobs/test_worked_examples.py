"""Tests on small synthetic datasets whose expected results can be calculated by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from rowsteward.plans import access, shop, staffing
from rowsteward.plans.access.tables import PRIVILEGES
from tests.support import to_multiset, index_by_key, make_records, values, write_inputs


@pytest.fixture(scope="module")
def company(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("company"),
        departments=make_records(
            "dept_id dept_name location",
            (101, "IT", "Building A"),
            (102, "Sales", "Harbour"),
            (103, "Legal", "Harbour"),
        ),
        employees=make_records(
            "emp_id department dept_id salary manager_id",
            (1, "IT", 101, Decimal(80000), None),
            (2, "IT", 101, Decimal(40000), 1),
            (3, "IT", 101, Decimal(40000), 2),
            (4, "Sales", 102, Decimal(60000), 1),
            (5, "Sales", None, None, 4),
        ),
        projects=make_records(
            "project_id project_name dept_id budget status",
            (1, "Portal", 101, Decimal(100000), "Active"),
            (2, "Backup", 101, Decimal(150000), "Closed"),
            (3, "Fair", 102, Decimal(75000), "Active"),
            (4, "Moonshot", None, Decimal(900000), "Active"),
        ),
        assignments=make_records(
            "assignment_id employee_id project_id hours_worked",
            (1, 1, 1, Decimal("100.1")),
            (2, 1, 2, Decimal("150.0")),
            (3, 2, 1, Decimal("50.0")),
            (4, 3, 2, None),
        ),
    )


def test_dept_dashboard_with_and_without_join_fan_out(spark, company):
    def collect_metrics(**options):
        dashboard = staffing.dept_dashboard(spark, company, **options)
        return index_by_key(dashboard, "dept_name", *dashboard.columns[2:])

    assert collect_metrics() == {
        "IT": (3, Decimal("53333.33"), 2, 750000, 250000),
        "Sales": (1, 60000, 1, 75000, 75000),
        "Legal": (0, 0, 0, 0, 0),
    }
    assert collect_metrics(fan_out=False)["IT"] == (
        3,
        Decimal("53333.33"),
        2,
        250000,
        Decimal("83333.33"),
    )


def test_tied_salaries_share_rank_and_nulls_rank_first(spark, company):
    ranks = staffing.salary_rank_with_hours(spark, company)
    assert index_by_key(ranks, "emp_id", "salary_rank", "avg_hours_worked") == {
        1: (1, Decimal("125.05")),
        2: (2, 50),
        3: (2, None),
        4: (2, None),
        5: (1, None),
    }


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (staffing.employees_never_assigned, "emp_id", [4, 5]),
        (staffing.employees_on_active_projects, "emp_id", [1, 2]),
        (staffing.paid_above_any_in_sales, "emp_id", [1]),
        (staffing.busy_projects, "project_name", ["Portal"]),
        (staffing.project_overview, "team_size", [0, 1, 3, 3]),
        (staffing.department_headcount, "employee_count", [0, 1, 3]),
        (staffing.department_roster_export, "emp_id", [1, 1, 2, 2, 3, 3, 4, None]),
        (staffing.unmatched_staff_and_departments, "dept_id", [103, None]),
        (staffing.manager_span_totals, "total_salary", [0, 40000, 140000]),
        (staffing.management_chain, "depth", [0, 1, 1, 2, 2]),
    ],
)
def test_report_column_has_expected_values(spark, company, job, column, expected):
    assert values(job(spark, company), column) == expected


def test_approval_tiers_exclude_their_lower_bound(spark, company):
    report = staffing.budget_approval_report(spark, company)
    assert index_by_key(report, "sort_no", "project_name", "approval_status") == {
        1: ("Backup", "Management Approval Needed"),
        2: ("Portal", "Standard Process"),
    }


def test_customer_delete_cascades_to_orders_and_order_details(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        shop_customers=make_records(
            "row_no customer_id registration_date",
            (1, 7, date(2020, 1, 1)),
            (2, 8, None),
        ),
        shop_orders=make_records(
            "row_no order_id customer_id", (1, 70, 7), (2, 80, 8), (3, 90, None)
        ),
        order_details=make_records(
            "row_no order_detail_id order_id", (1, 700, 70), (2, 800, 80)
        ),
    )
    assert to_multiset(shop.customer_cascade_delete(spark, input_dir)) == to_multiset(
        [("shop_customers", 1, 7), ("shop_orders", 1, 70), ("order_details", 1, 700)]
    )


def test_effective_privileges_follow_role_hierarchy(spark, tmp_path):
    access_log = make_records(
        "seq action kind grantee granted object_name",
        (2, "grant", "privilege", "readers", "SELECT", None),
        (4, "grant", "privilege", "editors", "ALL", "ledger"),
        (5, "revoke", "privilege", "editors", "ALL", None),
        (6, "grant", "privilege", "editors", "UPDATE", "ledger"),
        (7, "grant", "membership", "editors", "readers", None),
        (8, "grant", "membership", "user1", "editors", None),
        (9, "grant", "attribute", "admins", "SUPERUSER", None),
        (10, "grant", "membership", "user2", "admins", None),
        (11, "grant", "membership", "user3", "keepers", None),
    )
    input_dir = write_inputs(
        tmp_path,
        access_log=[
            row | {"logged_at": datetime(2025, 1, 1), "schema_name": "s"}
            for row in access_log
        ],
        db_objects=make_records(
            "object_id schema_name object_name owner_role created_seq",
            (1, "s", "ledger", "builders", 1),
            (2, "s", "newer", "keepers", 3),
        ),
    )
    audit = access.access_effective_privileges(spark, input_dir)

    def get_privileges(principal):
        return to_multiset(audit.filter(audit.principal == principal).drop("principal"))

    assert get_privileges("editors") == to_multiset(
        [(1, "SELECT", "inherited"), (1, "UPDATE", "direct")]
    )
    assert get_privileges("user1") == to_multiset(
        [(1, "SELECT", "inherited"), (1, "UPDATE", "inherited")]
    )
    assert get_privileges("user2") == to_multiset([])
    assert get_privileges("user3") == to_multiset(
        (2, privilege, "inherited") for privilege in PRIVILEGES
    )
    assert get_privileges("admins") == to_multiset(
        (n, p, "superuser") for n in (1, 2) for p in PRIVILEGES
    )
    assert access.access_wildcard_gaps(spark, input_dir).collect() == [
        ("readers", 2, "SELECT", 2)
    ]


def test_true_totals_count_every_row_once(spark, company):
    assert sorted(staffing.department_true_totals(spark, company).collect()) == [
        (
            101,
            3,
            160000,
            2,
            250000,
            Decimal("300.1"),
            Decimal("300.1"),
            Decimal("83333.33"),
        ),
        (102, 1, 60000, 1, 75000, 0, 0, 75000),
        (103, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_leadership_roles_contributors_and_orphan_references(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        departments=make_records(
            "dept_id head_emp_id", (1, 1), (2, 3), (3, 9), (4, None)
        ),
        employees=make_records(
            "emp_id dept_id manager_id", (1, 1, None), (2, 7, 1), (3, 7, 2), (4, 1, 2)
        ),
    )
    roles = index_by_key(staffing.leadership_roles(spark, input_dir), "emp_id", "role")
    assert roles == {
        1: "head_and_manager",
        2: "manager_only",
        3: "head_only",
        9: "head_only",
    }
    assert values(staffing.individual_contributors(spark, input_dir), "emp_id") == [
        3,
        4,
    ]
    orphans = sorted(staffing.orphan_references(spark, input_dir).collect())
    assert orphans == [("departments.head_emp_id", 9, 1), ("employees.dept_id", 7, 2)]


def test_order_total_reconciliation_and_status_summary(spark, tmp_path):
    amount = Decimal(6)
    input_dir = write_inputs(
        tmp_path,
        shop_orders=make_records(
            "row_no order_id total_amount status",
            (1, 1, amount, "pending"),
            (2, 2, amount, "pending"),
            (3, 3, None, "shipped"),
            (4, 4, amount, "lost"),
        ),
        order_details=make_records(
            "row_no order_detail_id order_id quantity unit_price",
            *((row_no, 1, 1, 1, amount) for row_no in (1, 2)),
            *((n + 1, n, n, 2, amount) for n in (2, 3, 5)),
        ),
    )
    assert sorted(shop.order_total_reconciliation(spark, input_dir).collect()) == [
        (2, "mismatch", 6, 12, 1),
        (3, "no_total", None, 12, 1),
        (4, "no_lines", 6, 0, 0),
        (5, "no_order", None, 12, 1),
    ]
    summary = index_by_key(
        shop.order_status_summary(spark, input_dir),
        "stage",
        "order_rows",
        "total_amount",
    )
    assert summary == {1: (2, 12), 2: (0, 0), 3: (1, 0), 4: (0, 0), 5: (0, 0)}


def test_role_directory_reflects_active_grants(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        db_objects=make_records(
            "object_id owner_role", (1, "staff"), (2, "staff"), (3, "pg_admin")
        ),
        access_log=make_records(
            "seq action kind grantee granted",
            (1, "grant", "attribute", "ada", "LOGIN"),
            (2, "grant", "attribute", "ada", "SUPERUSER"),
            (3, "revoke", "attribute", "ada", "SUPERUSER"),
            (4, "grant", "membership", "ada", "staff"),
        ),
    )
    assert sorted(access.access_role_directory(spark, input_dir).collect()) == [
        ("ada", True, False, False, False, 0, 0),
        ("staff", False, False, False, False, 1, 2),
    ]
