import sys

from thermolog.cli import main

sys.exit(main())
