"""Entry point for ``python -m navledger.llm REPORT DATA_DIR [options]``."""

from navledger.cli import get_module_jobs, main
from navledger.llm import reports

main(jobs=get_module_jobs(reports))
