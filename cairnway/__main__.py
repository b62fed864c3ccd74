import sys

from cairnway.cli import main

sys.exit(main())
