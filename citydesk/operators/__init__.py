"""Generic DataFrame -> DataFrame operators.  Column names are arguments; only
``citydesk.plans`` knows the service-request schema."""
