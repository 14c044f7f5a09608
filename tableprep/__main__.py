from tableprep.cli import main

main()
