"""Entry point for ``python -m waybill`` and ``spark-submit``."""

import logging
import sys

from waybill.cli import main

logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
logging.getLogger("waybill").setLevel(logging.INFO)
sys.exit(main())
