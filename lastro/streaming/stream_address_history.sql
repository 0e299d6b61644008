-- Streamed in one batch, the head offices give the first load of the address dimension.
SELECT * FROM {{ address_dimension }}
