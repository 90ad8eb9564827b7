import sys

from linemill.cli import main

sys.exit(main())
