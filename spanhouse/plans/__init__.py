"""Load plans: the rows to insert into each warehouse table and the order of the writes."""
