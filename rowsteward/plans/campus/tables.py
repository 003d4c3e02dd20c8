"""Schemas and migrations for the university dump tables, plus schemas for tables added later."""

from rowsteward.operators.migrations import (
    AddColumn,
    ChangeType,
    DropColumn,
    SetDefault,
)
from rowsteward.schema import Field, PrimaryKey, TableSpec


def _build_table_spec(name: str, /, **columns: str) -> TableSpec:
    """Build a table spec whose first column is an auto-generated primary key."""
    key = next(iter(columns))
    fields = [Field(column, data_type) for column, data_type in columns.items()]
    return TableSpec(name, fields, rules=[PrimaryKey(f"{name}_key", [key])], serial=key)


CAMPUS_DUMP = TableSpec(
    "campus_dump",
    [
        Field("line_no", "bigint"),
        Field("table_name", "string"),
        Field("line", "string"),
    ],
)

STUDENTS = _build_table_spec(
    "students",
    student_id="bigint",
    first_name="varchar(50)",
    last_name="varchar(50)",
    email="varchar(100)",
    phone="char(15)",
    date_of_birth="date",
    enrollment_date="date",
    gpa="decimal(3,2)",
    is_active="boolean",
    graduation_year="smallint",
)

PROFESSORS = _build_table_spec(
    "professors",
    professor_id="bigint",
    first_name="varchar(50)",
    last_name="varchar(50)",
    email="varchar(100)",
    office_number="varchar(20)",
    hire_date="date",
    salary="decimal(12,2)",
    is_tenured="boolean",
    years_experience="int",
)

COURSES = _build_table_spec(
    "courses",
    course_id="bigint",
    course_code="char(8)",
    course_title="varchar(100)",
    description="string",
    credits="smallint",
    max_enrollment="int",
    course_fee="decimal(8,2)",
    is_online="boolean",
    created_at="timestamp_ntz",
)

CLASS_SCHEDULE = _build_table_spec(
    "class_schedule",
    schedule_id="bigint",
    course_id="bigint",
    professor_id="bigint",
    classroom="varchar(20)",
    class_date="date",
    start_time="time",
    end_time="time",
    duration="interval",
)

STUDENT_RECORDS = _build_table_spec(
    "student_records",
    record_id="bigint",
    student_id="bigint",
    course_id="bigint",
    semester="varchar(20)",
    year="int",
    grade="char(2)",
    attendance_percentage="decimal(4,1)",
    submission_timestamp="timestamp",
    last_updated="timestamp",
)

DUMPED_TABLES = [STUDENTS, PROFESSORS, COURSES, CLASS_SCHEDULE, STUDENT_RECORDS]

MIGRATIONS = {
    "students": [
        AddColumn("middle_name", "varchar(30)"),
        AddColumn("student_status", "varchar(20)", default="'ACTIVE'"),
        ChangeType("phone", "varchar(20)"),
        SetDefault("gpa", "0.00"),
        AddColumn("advisor_id", "bigint"),
    ],
    "professors": [
        AddColumn("department_code", "char(5)"),
        AddColumn("research_area", "string"),
        ChangeType("years_experience", "smallint"),
        SetDefault("is_tenured", "false"),
        AddColumn("last_promotion_date", "date"),
        AddColumn("department_id", "bigint"),
    ],
    "courses": [
        AddColumn("prerequisite_course_id", "bigint"),
        AddColumn("difficulty_level", "smallint"),
        ChangeType("course_code", "varchar(10)"),
        SetDefault("credits", "3"),
        AddColumn("lab_required", "boolean", default="false"),
        AddColumn("department_id", "bigint"),
    ],
    "class_schedule": [
        AddColumn("room_capacity", "int"),
        DropColumn("duration"),
        AddColumn("session_type", "varchar(15)"),
        ChangeType("classroom", "varchar(30)"),
        AddColumn("equipment_needed", "string"),
    ],
    "student_records": [
        AddColumn("extra_credit_points", "decimal(3,1)", default="0.0"),
        ChangeType("grade", "varchar(5)"),
        AddColumn("final_exam_date", "date"),
        DropColumn("last_updated"),
    ],
}

ACADEMIC_DEPARTMENTS = _build_table_spec(
    "departments",
    department_id="bigint",
    department_name="varchar(100)",
    department_code="char(5)",
    building="varchar(50)",
    phone="varchar(15)",
    budget="decimal(15,2)",
    established_year="int",
)

LIBRARY_BOOKS = _build_table_spec(
    "library_books",
    book_id="bigint",
    isbn="char(13)",
    title="varchar(200)",
    author="varchar(100)",
    publisher="varchar(100)",
    publication_date="date",
    price="decimal(8,2)",
    is_available="boolean",
    acquisition_timestamp="timestamp_ntz",
)

STUDENT_BOOK_LOANS = _build_table_spec(
    "student_book_loans",
    loan_id="bigint",
    student_id="bigint",
    book_id="bigint",
    loan_date="date",
    due_date="date",
    return_date="date",
    fine_amount="decimal(8,2)",
    loan_status="varchar(20)",
)

GRADE_SCALE = _build_table_spec(
    "grade_scale",
    grade_id="bigint",
    letter_grade="char(2)",
    min_percentage="decimal(4,1)",
    max_percentage="decimal(4,1)",
    gpa_points="decimal(3,2)",
)

SEMESTER_CALENDAR = _build_table_spec(
    "semester_calendar",
    semester_id="bigint",
    semester_name="varchar(20)",
    academic_year="int",
    start_date="date",
    end_date="date",
    registration_deadline="timestamp",
    is_current="boolean",
)
