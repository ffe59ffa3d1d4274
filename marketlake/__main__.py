"""``python -m marketlake JOB RAW_FOLDER``: see :mod:`marketlake.cli`."""

import sys

from marketlake.cli import main

sys.exit(main())
