from rowsteward.cli import main

main()
