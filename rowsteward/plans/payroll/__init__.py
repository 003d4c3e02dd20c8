"""Jobs that modify the staffing tables: hires, merges, raises, cleanup and archiving."""

from rowsteward.plans.payroll.adoption import employee_rule_adoption
from rowsteward.plans.payroll.cleanup import (
    archive_inactive_employees,
    prune_departments_and_projects,
    purge_employee_records,
)
from rowsteward.plans.payroll.closing import staffing_period_close
from rowsteward.plans.payroll.feed import (
    employee_changes_merge,
    employee_version_history,
    it_view_apply_writes,
    it_view_check_option,
    reassign_managers,
    salary_view_write_through,
)
from rowsteward.plans.payroll.hires import (
    employee_insert_validation,
    hire_if_absent,
    hire_intake,
)
from rowsteward.plans.payroll.maintenance import payroll_maintenance_run
from rowsteward.plans.payroll.reviews import (
    department_budget_reset,
    extend_project_deadlines,
    pay_review_changes,
    raise_by_department_budget,
    snapshot_before_raise,
)

__all__ = [
    "archive_inactive_employees",
    "department_budget_reset",
    "employee_changes_merge",
    "employee_insert_validation",
    "employee_rule_adoption",
    "employee_version_history",
    "extend_project_deadlines",
    "hire_if_absent",
    "hire_intake",
    "it_view_apply_writes",
    "it_view_check_option",
    "pay_review_changes",
    "payroll_maintenance_run",
    "prune_departments_and_projects",
    "purge_employee_records",
    "raise_by_department_budget",
    "reassign_managers",
    "salary_view_write_through",
    "snapshot_before_raise",
    "staffing_period_close",
]
