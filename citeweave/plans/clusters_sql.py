"""Reference SQL for clustering papers into two eras by publication year."""

from citeweave.plans.shared_sql import CATALOG, ERAS

YEAR_CLUSTERS = f"WITH {CATALOG}, {ERAS} SELECT * FROM eras"
