"""CLI entry point for ``python -m dealtrail`` and spark-submit."""

import logging

from dealtrail.cli import main

logging.basicConfig(format="%(asctime)s %(message)s")
logging.getLogger("dealtrail").setLevel(logging.INFO)
raise SystemExit(main())
