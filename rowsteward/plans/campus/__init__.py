"""Typed loads and schema migrations of a university database, from its text dump."""

from rowsteward.plans.campus.loading import (
    campus_database_upgrade,
    campus_quarantine_replay,
    campus_typed_load,
)
from rowsteward.plans.campus.migrations import (
    class_schedule_migration,
    courses_migration,
    professors_migration,
    student_records_migration,
    students_migration,
)

__all__ = [
    "campus_database_upgrade",
    "campus_quarantine_replay",
    "campus_typed_load",
    "class_schedule_migration",
    "courses_migration",
    "professors_migration",
    "student_records_migration",
    "students_migration",
]
