from titlemill.cli import main

main()
