-- The border entries of the snapshots alone.
SELECT * FROM border_entries SEMI JOIN snapshots USING (poll_order)
