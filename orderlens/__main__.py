from orderlens.cli import main

main()
