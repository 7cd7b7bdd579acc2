-- Dimension rows whose snapshot name differs from the frozen name.
SELECT d.id AS dim_id, d.object_id, d.courier_name AS dim_name, s.name AS snapshot_name
FROM courier_dim d JOIN (SELECT DISTINCT _id, name FROM couriers) s ON d.object_id = s._id
WHERE d.courier_name <> s.name
