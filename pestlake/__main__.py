import sys

from pestlake.cli import main

sys.exit(main())
