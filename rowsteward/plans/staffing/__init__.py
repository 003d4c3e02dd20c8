"""Reports, views, audits and streams over employees, departments, projects and assignments."""

from rowsteward.plans.staffing.audits import (
    duplicate_assignments,
    orphan_references,
    staffing_constraint_audit,
)
from rowsteward.plans.staffing.estimates import (
    approx_key_profile,
    approx_project_team_sizes,
    approx_salary_bands,
    missing_salary_estimates,
)
from rowsteward.plans.staffing.managers import (
    employee_managers,
    individual_contributors,
    leadership_roles,
    management_chain,
    manager_span_totals,
)
from rowsteward.plans.staffing.people import (
    employee_directory,
    employee_selections,
    employees_never_assigned,
    employees_on_active_projects,
    employees_with_assignments,
    paid_above_any_in_sales,
    salary_and_tenure,
    salary_rank_with_hours,
    top_paid_employees,
    top_paid_per_department,
    well_paid_it_staff,
    well_paid_or_recent_staff,
)
from rowsteward.plans.staffing.placement import (
    building_staff_lists,
    department_project_coverage,
    department_roster_export,
    departments_with_staff,
    employee_department_natural,
    employee_location_matrix,
    employee_project_options,
    employees_with_department,
    staff_department_coverage,
    unmatched_staff_and_departments,
)
from rowsteward.plans.staffing.runs import database_backup_clone, staffing_report_run
from rowsteward.plans.staffing.streams import (
    stream_assignment_gate,
    stream_employee_upserts,
    stream_project_hours,
)
from rowsteward.plans.staffing.summaries import (
    dept_summary_refresh,
    dept_summary_refresh_diff,
    project_stats_deferred,
)
from rowsteward.plans.staffing.totals import (
    busy_projects,
    department_headcount,
    department_names_in_use,
    department_pay_profile,
    department_true_totals,
    departments_with_several_staff,
    payroll_totals,
    project_budget_summary,
    project_hours_totals,
    well_paid_departments,
)
from rowsteward.plans.staffing.views import (
    audience_views,
    budget_approval_report,
    dept_dashboard,
    dept_statistics,
    employee_details_view,
    project_overview,
)

__all__ = [
    "approx_key_profile",
    "approx_project_team_sizes",
    "approx_salary_bands",
    "audience_views",
    "budget_approval_report",
    "building_staff_lists",
    "busy_projects",
    "database_backup_clone",
    "department_headcount",
    "department_names_in_use",
    "department_pay_profile",
    "department_project_coverage",
    "department_roster_export",
    "department_true_totals",
    "departments_with_several_staff",
    "departments_with_staff",
    "dept_dashboard",
    "dept_statistics",
    "dept_summary_refresh",
    "dept_summary_refresh_diff",
    "duplicate_assignments",
    "employee_department_natural",
    "employee_details_view",
    "employee_directory",
    "employee_location_matrix",
    "employee_managers",
    "employee_project_options",
    "employee_selections",
    "employees_never_assigned",
    "employees_on_active_projects",
    "employees_with_assignments",
    "employees_with_department",
    "individual_contributors",
    "leadership_roles",
    "management_chain",
    "manager_span_totals",
    "missing_salary_estimates",
    "orphan_references",
    "paid_above_any_in_sales",
    "payroll_totals",
    "project_budget_summary",
    "project_hours_totals",
    "project_overview",
    "project_stats_deferred",
    "salary_and_tenure",
    "salary_rank_with_hours",
    "staff_department_coverage",
    "staffing_constraint_audit",
    "staffing_report_run",
    "stream_assignment_gate",
    "stream_employee_upserts",
    "stream_project_hours",
    "top_paid_employees",
    "top_paid_per_department",
    "unmatched_staff_and_departments",
    "well_paid_departments",
    "well_paid_it_staff",
    "well_paid_or_recent_staff",
]
