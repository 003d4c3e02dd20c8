"""Prebuilt jobs for five domains: staffing, payroll, shop, campus and access.

A job is a function ``job(spark, input_dir)`` that returns a DataFrame. Jobs that write also take
``output_dir``, and resume from it when it is passed again. Jobs that need a date take ``as_of``.
Each job has a reference query in ``sql/<job>.sql``, and the tests compare their results.
"""

from datetime import date

# Default business date. It is fixed so that runs are reproducible.
DEFAULT_AS_OF = date(2026, 2, 28)
