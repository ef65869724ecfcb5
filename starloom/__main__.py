"""``python -m starloom JOB --data-dir DIR ...``"""

import sys

from starloom.cli import main

sys.exit(main())
