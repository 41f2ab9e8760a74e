SELECT source, id, name, latitude, longitude, updated_at, delivery_id, (name = 'TO DELETE') IS TRUE AS marked_for_deletion
FROM ${valid_deliveries} QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY updated_at DESC, delivery_id DESC) = 1
