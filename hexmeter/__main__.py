from hexmeter.cli import main

main()
