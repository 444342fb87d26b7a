import sys

from payerlake.cli import main

sys.exit(main())
