-- The fields of each table, as the dump has them.
FROM (
    VALUES
    ('students', 'student_id bigint;first_name varchar(50);last_name varchar(50);'
        || 'email varchar(100);phone char(15);date_of_birth date;enrollment_date date;'
        || 'gpa decimal(3,2);is_active boolean;graduation_year smallint'),
    ('professors', 'professor_id bigint;first_name varchar(50);last_name varchar(50);'
        || 'email varchar(100);office_number varchar(20);hire_date date;salary decimal(12,2);'
        || 'is_tenured boolean;years_experience int'),
    ('courses', 'course_id bigint;course_code char(8);course_title varchar(100);'
        || 'description text;credits smallint;max_enrollment int;course_fee decimal(8,2);'
        || 'is_online boolean;created_at timestamp'),
    ('class_schedule', 'schedule_id bigint;course_id bigint;professor_id bigint;'
        || 'classroom varchar(20);class_date date;start_time time;end_time time;duration interval'),
    ('student_records', 'record_id bigint;student_id bigint;course_id bigint;'
        || 'semester varchar(20);year int;grade char(2);attendance_percentage decimal(4,1);'
        || 'submission_timestamp timestamptz;last_updated timestamptz')
) AS layouts (table_name, declaration)
