"""Schemas of the exported catalog and grant history used by the access audits."""

from rowsteward.schema import NOW, Field, PrimaryKey, TableSpec

# Privileges that can be granted on a table or view, and the keyword for all of them.
PRIVILEGES = [
    "SELECT",
    "INSERT",
    "UPDATE",
    "DELETE",
    "TRUNCATE",
    "REFERENCES",
    "TRIGGER",
]
ALL_PRIVILEGES = "ALL"

# Role attributes, keyed by output column name.
ATTRIBUTES = {
    "can_login": "LOGIN",
    "can_create_db": "CREATEDB",
    "can_create_role": "CREATEROLE",
    "is_superuser": "SUPERUSER",
}
# LIKE pattern for the names that the database server reserves for system roles.
SYSTEM_ROLES = r"pg\_%"

DB_OBJECTS = TableSpec(
    "db_objects",
    [
        Field("object_id", "bigint"),
        Field("schema_name", "string"),
        Field("object_name", "string"),
        Field("object_type", "string"),
        Field("owner_role", "string"),
        Field("created_seq", "bigint"),
    ],
    rules=[PrimaryKey("db_objects_key", ["object_id"])],
)

# ``granted`` is a privilege, a role or an attribute, depending on ``kind``. Rows with the same
# ``seq`` are duplicates. A privilege with a null ``object_name`` applies to every object that
# existed in the schema at that time.
ACCESS_LOG = TableSpec(
    "access_log",
    [
        Field("seq", "bigint"),
        Field("logged_at", "timestamp_ntz", default=NOW),
        Field("action", "string"),
        Field("kind", "string"),
        Field("grantee", "string"),
        Field("granted", "string"),
        Field("schema_name", "string"),
        Field("object_name", "string"),
    ],
    serial="seq",
)
