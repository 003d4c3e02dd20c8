import re

from rowsteward.plans.catalog import JOBS


def test_readme_examples_run(spark, small_dir, tmp_path, pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text()
    examples = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    assert examples
    for example in examples:
        exec(
            example.replace("/data/tables", small_dir).replace(
                "/data/runs", str(tmp_path)
            ),
            {},
        )


def test_jobs_doc_lists_every_job(pytestconfig):
    jobs_doc = (pytestconfig.rootpath / "JOBS.md").read_text()
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(JOBS)
