from chartwright.cli import main

main()
