"""Generic DataFrame transformations. They take columns and keys as arguments and do not depend
on any specific table."""
