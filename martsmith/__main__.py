"""``python -m martsmith <job> --raw <folder>``: see :mod:`martsmith.cli`."""

import sys

from martsmith.cli import main

sys.exit(main())
