-- The deliveries that name a known source and a store.
FROM ${distinct_deliveries} WHERE source IN ('GI', 'TH') AND id IS NOT NULL
