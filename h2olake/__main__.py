from h2olake.cli import main

main()
