SELECT cluster, component, name, arg_min(value, (instance, value)) AS value FROM (
  SELECT cluster, component, name, value, instance FROM cluster_settings)
GROUP BY ALL
